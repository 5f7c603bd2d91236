SELECT CAST(ROW_NUMBER() OVER (ORDER BY priority_score DESC, estimated_recoverable DESC, detection_key) AS INTEGER) AS rank,
       detection_key, exception_type, source_record_id, customer_id, priority_score, priority_band, estimated_recoverable
FROM banded ORDER BY priority_score DESC, estimated_recoverable DESC, detection_key LIMIT 25
