SELECT TRIM(category) AS category, TRIM(exception_type) AS exception_type, COUNT(*) AS records,
       COUNT(DISTINCT TRIM(source_record_id)) AS distinct_records,
       COUNT(*) - COUNT(DISTINCT TRIM(source_record_id)) AS duplicates
FROM raw_ground_truth GROUP BY 1, 2
