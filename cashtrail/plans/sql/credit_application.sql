, paid AS (SELECT invoice_id, SUM(payment_amount) AS paid FROM core_payments WHERE payment_date <= DATE '2026-09-12' GROUP BY 1),
balances AS (SELECT i.invoice_id, o.customer_id, i.due_date, i.invoice_amount - COALESCE(p.paid, 0) AS balance
             FROM core_invoices i JOIN core_orders o USING (order_id) LEFT JOIN paid p USING (invoice_id)),
credit AS (SELECT customer_id, -SUM(balance) AS credit FROM balances WHERE balance < 0 GROUP BY 1),
owed AS (SELECT *, SUM(balance) OVER (PARTITION BY customer_id ORDER BY due_date, invoice_id) - balance AS before FROM balances WHERE balance > 0),
applied AS (SELECT o.*, GREATEST(0, LEAST(balance, COALESCE(credit, 0) - before)) AS used FROM owed o LEFT JOIN credit USING (customer_id))
SELECT invoice_id, customer_id, due_date, balance AS open_balance, used AS credit_applied, balance - used AS balance_left FROM applied
