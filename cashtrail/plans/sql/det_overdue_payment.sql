SELECT exception_type, source_table, source_record_id, customer_id, detected_date, severity, CAST(gross AS DECIMAL(16,2)) AS gross_exposure, CAST(recoverable AS DECIMAL(16,2)) AS estimated_recoverable FROM d_overdue
