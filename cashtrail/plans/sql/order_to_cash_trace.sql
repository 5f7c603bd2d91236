, det_orders AS (
    SELECT d.exception_type, d.estimated_recoverable, COALESCE(s.order_id, i.order_id, d.source_record_id) AS order_id
    FROM dets d LEFT JOIN core_shipments s ON d.source_table = 'core.shipments' AND s.shipment_id = d.source_record_id
    LEFT JOIN core_invoices i ON d.source_table = 'core.invoices' AND i.invoice_id = d.source_record_id
),
traced AS (
    SELECT o.order_id, o.customer_id, o.order_date,
           COALESCE((SELECT SUM(line_total) FROM core_order_items x WHERE x.order_id = o.order_id), 0) AS order_value,
           (SELECT MIN(ship_date) FROM core_shipments x WHERE x.order_id = o.order_id) AS first_ship_date,
           (SELECT MIN(invoice_date) FROM core_invoices x WHERE x.order_id = o.order_id) AS first_invoice_date,
           COALESCE((SELECT SUM(invoice_amount) FROM core_invoices x WHERE x.order_id = o.order_id), 0) AS invoiced_amount,
           (SELECT MAX(p.payment_date) FROM core_payments p JOIN core_invoices x ON x.invoice_id = p.invoice_id WHERE x.order_id = o.order_id) AS last_payment_date,
           COALESCE((SELECT SUM(p.payment_amount) FROM core_payments p JOIN core_invoices x ON x.invoice_id = p.invoice_id WHERE x.order_id = o.order_id), 0) AS paid_amount,
           COALESCE((SELECT list_sort(list(DISTINCT exception_type)) FROM det_orders x WHERE x.order_id = o.order_id), []) AS exception_types,
           COALESCE((SELECT SUM(estimated_recoverable) FROM det_orders x WHERE x.order_id = o.order_id), 0) AS estimated_recoverable
    FROM core_orders o
)
SELECT order_id, customer_id, order_date, order_value, first_ship_date, first_invoice_date, invoiced_amount, last_payment_date, paid_amount,
       CASE WHEN first_invoice_date IS NOT NULL AND paid_amount >= invoiced_amount THEN 'paid' WHEN first_invoice_date IS NOT NULL THEN 'invoiced'
            WHEN first_ship_date IS NOT NULL THEN 'shipped' ELSE 'ordered' END AS stage,
       exception_types, estimated_recoverable
FROM traced
