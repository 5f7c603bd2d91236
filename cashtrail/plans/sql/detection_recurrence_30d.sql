SELECT exception_type, source_record_id, customer_id, detected_date, recurrence_count_30d FROM dets
