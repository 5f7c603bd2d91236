SELECT exception_type, source_table, source_record_id, customer_id, CAST(detected_date AS DATE) AS detected_date, severity, CAST(exposure AS DECIMAL(16,2)) AS gross_exposure, CAST(exposure AS DECIMAL(16,2)) AS estimated_recoverable FROM d_missing
