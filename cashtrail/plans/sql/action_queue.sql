SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.priority_score DESC, c.estimated_recoverable DESC, c.detection_key) AS INTEGER) AS rank,
       c.detection_key, c.priority_band, c.priority_score, c.exception_type, cu.customer_name, c.severity,
       c.estimated_recoverable, c.recurrence_count_30d, c.status, c.recommended_action
FROM current_cases c LEFT JOIN core_customers cu ON cu.customer_id = c.customer_id
