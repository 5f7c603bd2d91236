SELECT CAST(date_trunc('month', detected_date) AS DATE) AS month, exception_type, COUNT(*) AS detections,
       CAST(SUM(gross_exposure) AS DECIMAL(26,2)) AS gross_exposure,
       CAST(SUM(estimated_recoverable) AS DECIMAL(26,2)) AS estimated_recoverable,
       COUNT(DISTINCT customer_id) AS customers
FROM dets GROUP BY 1, 2 ORDER BY 1, 2
