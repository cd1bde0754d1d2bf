-- uses: etl_quality_report
SELECT CAST(COUNT(*) AS BIGINT) AS total_checks,
  CAST(COUNT(DISTINCT area) AS BIGINT) AS areas_count,
  CAST(COALESCE(SUM(CASE WHEN area = 'relationships' THEN value_num END), 0) AS BIGINT) AS relationship_issues,
  CAST(SUM(CASE WHEN area = 'missing' THEN 1 ELSE 0 END) AS BIGINT) AS missing_checks
FROM etl_quality_report
