SELECT CAST(ROW_NUMBER() OVER (ORDER BY priority_score DESC, estimated_recoverable DESC, detection_key) AS INTEGER) AS rank,
       detection_key, exception_type, priority_band, priority_score, estimated_recoverable, status, recommended_action
FROM current_cases WHERE status IN ('Open', 'Investigating')
