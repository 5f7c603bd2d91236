SELECT exception_type, source_table, source_record_id, customer_id, detected_date, severity, CAST(total_paid AS DECIMAL(18,2)) AS total_paid, CAST(exposure AS DECIMAL(16,2)) AS gross_exposure, CAST(exposure AS DECIMAL(16,2)) AS estimated_recoverable FROM d_partial_pay
