SELECT category, exception_type, COUNT(*) AS rows FROM raw_ground_truth GROUP BY 1, 2
UNION ALL SELECT 'total', NULL, COUNT(*) FROM raw_ground_truth
