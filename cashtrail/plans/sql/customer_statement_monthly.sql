, moves AS (
    SELECT o.customer_id, date_trunc('month', i.invoice_date) AS month, i.invoice_amount AS billed, 0 AS collected
    FROM core_invoices i JOIN core_orders o ON o.order_id = i.order_id WHERE i.invoice_date <= DATE '2026-09-12'
    UNION ALL
    SELECT o.customer_id, date_trunc('month', p.payment_date), 0, p.payment_amount
    FROM core_payments p JOIN core_invoices i ON i.invoice_id = p.invoice_id JOIN core_orders o ON o.order_id = i.order_id
    WHERE p.payment_date <= DATE '2026-09-12'
),
months AS (
    SELECT customer_id, CAST(unnest(generate_series(CAST(MIN(month) AS TIMESTAMP), TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM moves GROUP BY customer_id
),
sums AS (
    SELECT m.customer_id, m.month, COALESCE(SUM(v.billed), 0) AS billed, COALESCE(SUM(v.collected), 0) AS collected
    FROM months m LEFT JOIN moves v ON v.customer_id = m.customer_id AND v.month = m.month GROUP BY ALL
)
SELECT customer_id, month, SUM(billed - collected) OVER w - (billed - collected) AS opening_balance, billed, collected,
       SUM(billed - collected) OVER w AS closing_balance
FROM sums WINDOW w AS (PARTITION BY customer_id ORDER BY month)
