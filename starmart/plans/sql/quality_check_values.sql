-- uses: etl_quality_report
SELECT check_name, COALESCE(TRY_CAST(value AS DOUBLE), 0) AS value_num
FROM etl_quality_report WHERE area = 'relationships' ORDER BY value_num, check_name
