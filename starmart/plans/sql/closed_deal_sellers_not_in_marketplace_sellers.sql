SELECT 'relationships' AS area, 'closed_deal_sellers_not_in_marketplace_sellers' AS check_name, CAST((SELECT COUNT(*) FROM closed_deals d WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id IS NOT DISTINCT FROM d.seller_id)) AS BIGINT) AS value
