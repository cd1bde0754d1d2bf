SELECT 'relationships' AS area, 'deals_without_mql' AS check_name, CAST((SELECT COUNT(*) FROM closed_deals d WHERE NOT EXISTS (SELECT 1 FROM marketing_leads l WHERE l.mql_id IS NOT DISTINCT FROM d.mql_id)) AS BIGINT) AS value
