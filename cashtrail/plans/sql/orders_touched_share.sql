, bt AS (SELECT source_table, source_record_id AS rid FROM stg_ground_truth WHERE category = 'business_exception'),
touched AS (
    SELECT DISTINCT order_id FROM (
        SELECT rid AS order_id FROM bt WHERE source_table = 'orders'
        UNION ALL SELECT i.order_id FROM bt JOIN raw_invoices i ON i.invoice_id = bt.rid WHERE bt.source_table = 'invoices'
        UNION ALL SELECT s.order_id FROM bt JOIN raw_shipments s ON s.shipment_id = bt.rid WHERE bt.source_table = 'shipments'
        UNION ALL SELECT i.order_id FROM bt JOIN raw_payments p ON p.payment_id = bt.rid
                  JOIN raw_invoices i ON i.invoice_id = p.invoice_id WHERE bt.source_table = 'payments'
    ) WHERE order_id IS NOT NULL
)
SELECT (SELECT COUNT(*) FROM touched) AS orders_touched, (SELECT COUNT(DISTINCT order_id) FROM raw_orders) AS orders_total,
       ROUND((SELECT COUNT(*) FROM touched) / (SELECT COUNT(DISTINCT order_id) FROM raw_orders), 4) AS share
