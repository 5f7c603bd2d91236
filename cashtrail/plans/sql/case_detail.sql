SELECT c.detection_key, c.exception_type, c.source_record_id, cu.customer_name, cu.region, cu.segment, c.status,
       c.priority_band, c.estimated_recoverable, c.actual_recovered, f.factor_dimension, f.factor_value
FROM current_cases c LEFT JOIN core_customers cu ON cu.customer_id = c.customer_id
LEFT JOIN factors f ON f.detection_key = c.detection_key
