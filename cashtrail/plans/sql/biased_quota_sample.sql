, bt AS (SELECT source_table, source_record_id AS rid FROM stg_ground_truth WHERE category = 'business_exception'),
planted AS (
    SELECT DISTINCT order_id FROM (
        SELECT rid AS order_id FROM bt WHERE source_table = 'orders'
        UNION ALL SELECT i.order_id FROM bt JOIN raw_invoices i ON i.invoice_id = bt.rid WHERE bt.source_table = 'invoices'
        UNION ALL SELECT s.order_id FROM bt JOIN raw_shipments s ON s.shipment_id = bt.rid WHERE bt.source_table = 'shipments'
        UNION ALL SELECT i.order_id FROM bt JOIN raw_payments p ON p.payment_id = bt.rid
                  JOIN raw_invoices i ON i.invoice_id = p.invoice_id WHERE bt.source_table = 'payments'
    ) WHERE order_id IS NOT NULL
), cand AS (
    SELECT o.order_id,
           EXISTS (SELECT 1 FROM core_shipments s WHERE s.order_id = o.order_id
                   AND s.fulfillment_center IN ('FC-Delta', 'FC-Sierra')) AS in_stratum
    FROM core_orders o WHERE o.order_id NOT IN (SELECT order_id FROM planted)
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY in_stratum ORDER BY md5('review' || order_id), order_id) AS r,
           COUNT(*) OVER (PARTITION BY in_stratum) AS avail
    FROM cand
), quota AS (
    SELECT COALESCE(MAX(avail) FILTER (WHERE in_stratum), 0) AS a_s,
           COALESCE(MAX(avail) FILTER (WHERE NOT in_stratum), 0) AS a_r FROM ranked
)
SELECT order_id, in_stratum FROM ranked, quota
WHERE (in_stratum AND r <= LEAST(a_s, 600 + GREATEST(400 - a_r, 0)))
   OR (NOT in_stratum AND r <= LEAST(a_r, 400 + GREATEST(600 - a_s, 0)))
