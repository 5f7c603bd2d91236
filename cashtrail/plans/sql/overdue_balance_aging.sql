, paid AS (SELECT invoice_id, SUM(payment_amount) AS paid FROM core_payments WHERE payment_date <= DATE '2026-09-12' GROUP BY 1),
b AS (SELECT i.invoice_id, d.segment, i.invoice_amount - COALESCE(p.paid, 0) AS balance, DATE '2026-09-12' - i.due_date AS days
      FROM core_invoices i LEFT JOIN paid p USING (invoice_id) LEFT JOIN order_dims d ON d.order_id = i.order_id)
SELECT segment, CASE WHEN days <= 0 THEN 'current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
                     WHEN days <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       COUNT(*) AS invoices, CAST(SUM(balance) AS DECIMAL(26,2)) AS balance
FROM b WHERE balance > 0 GROUP BY 1, 2 ORDER BY 1, 2
