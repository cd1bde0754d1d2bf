-- uses: etl_quality_report
SELECT area, CAST(COUNT(*) AS BIGINT) AS checks_count FROM etl_quality_report GROUP BY area ORDER BY area
