-- uses: lead_rows
SELECT COALESCE(origin, 'unknown') AS origin, CAST(COUNT(*) AS BIGINT) AS mql_count
FROM lead_rows GROUP BY 1 ORDER BY mql_count DESC, origin
