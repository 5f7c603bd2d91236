SELECT invoice_id, order_id, invoice_date, due_date, invoice_amount, expected_amount, CAST(total_paid AS DECIMAL(26,2)) AS total_paid, latest_payment_date, payment_count FROM ips
