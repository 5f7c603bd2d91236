SELECT detection_key, exception_type, source_record_id, customer_id, estimated_recoverable, financial_points,
       severity_points, recurrence_points, confidence_points, priority_score, priority_band, status,
       actual_recovered, recommended_action
FROM banded
