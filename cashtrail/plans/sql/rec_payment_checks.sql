, inv AS (SELECT invoice_id, MIN(invoice_date) AS invoice_date, MIN(due_date) AS due_date, MIN(invoice_amount) AS invoice_amount
          FROM stg_invoices WHERE invoice_id IS NOT NULL GROUP BY 1),
j AS (SELECT p.*, i.invoice_id AS known, i.invoice_date, i.due_date, i.invoice_amount
      FROM stg_payments p LEFT JOIN inv i ON i.invoice_id = p.invoice_id)
SELECT * FROM (
    SELECT 'unknown_invoice' AS check_name, COUNT(*) FILTER (WHERE known IS NULL) AS violations FROM j
    UNION ALL SELECT 'paid_not_after_invoice', COUNT(*) FILTER (WHERE payment_date <= invoice_date) FROM j
    UNION ALL SELECT 'paid_after_due', COUNT(*) FILTER (WHERE payment_date > due_date) FROM j
    UNION ALL SELECT 'amount_ne_invoice', COUNT(*) FILTER (WHERE payment_amount IS NULL OR invoice_amount IS NULL OR payment_amount <> invoice_amount) FROM j
    UNION ALL SELECT 'status_not_posted', COUNT(*) FILTER (WHERE status IS NULL OR status <> 'posted') FROM j
)
