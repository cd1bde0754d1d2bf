SELECT 'missing' AS area, 'closed_deals_missing_declared_revenue' AS check_name, CAST((SELECT COUNT(*) FROM closed_deals WHERE declared_monthly_revenue IS NULL) AS BIGINT) AS value
