SELECT * FROM (
    SELECT 'invoice_amount_missing' AS check_name, COUNT(*) FILTER (WHERE invoice_amount IS NULL) AS violations FROM stg_invoices
    UNION ALL SELECT 'invoice_amount_negative', COUNT(*) FILTER (WHERE invoice_amount < 0) FROM stg_invoices
    UNION ALL SELECT 'expected_amount_missing', COUNT(*) FILTER (WHERE expected_amount IS NULL) FROM stg_invoices
    UNION ALL SELECT 'expected_amount_negative', COUNT(*) FILTER (WHERE expected_amount < 0) FROM stg_invoices
)
