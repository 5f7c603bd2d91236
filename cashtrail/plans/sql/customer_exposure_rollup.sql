SELECT d.customer_id, d.exception_type, cu.customer_name, COUNT(*) AS detections,
       CAST(SUM(d.gross_exposure) AS DECIMAL(26,2)) AS gross_exposure,
       CAST(SUM(d.estimated_recoverable) AS DECIMAL(26,2)) AS estimated_recoverable,
       MAX(d.recurrence_count_30d) AS max_recurrence_30d,
       COALESCE((SELECT COUNT(*) FROM core_orders o WHERE o.customer_id = d.customer_id), 0) AS orders
FROM dets d LEFT JOIN core_customers cu ON cu.customer_id = d.customer_id
GROUP BY d.customer_id, d.exception_type, cu.customer_name
