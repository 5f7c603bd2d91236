, det_orders AS (
    SELECT DISTINCT d.exception_type, COALESCE(s.order_id, i.order_id, d.source_record_id) AS order_id
    FROM dets d LEFT JOIN core_shipments s ON d.source_table = 'core.shipments' AND s.shipment_id = d.source_record_id
    LEFT JOIN core_invoices i ON d.source_table = 'core.invoices' AND i.invoice_id = d.source_record_id
),
dimension_values AS (
    SELECT order_id, 'customer_segment' AS dim, segment AS val FROM core_orders JOIN core_customers USING (customer_id)
    UNION ALL SELECT order_id, 'region', region FROM core_orders JOIN core_customers USING (customer_id)
    UNION ALL SELECT order_id, 'payment_terms', terms FROM order_dims
    UNION ALL SELECT o.order_id, 'fulfillment_center', COALESCE((SELECT fulfillment_center FROM core_shipments s
        WHERE s.order_id = o.order_id ORDER BY ship_date, shipment_id LIMIT 1), 'none') FROM core_orders o
),
views AS (
    SELECT order_id, dim AS dimension_a, val AS value_a, NULL AS dimension_b, NULL AS value_b FROM dimension_values
    UNION ALL
    SELECT a.order_id, a.dim, a.val, b.dim, b.val FROM dimension_values a JOIN dimension_values b ON a.order_id = b.order_id AND a.dim < b.dim
),
rated AS (
    SELECT t.exception_type, v.dimension_a, v.value_a, v.dimension_b, v.value_b, COUNT(*) AS orders, COUNT(d.order_id) AS affected_orders,
           (SELECT COUNT(*) FROM det_orders x WHERE x.exception_type = t.exception_type) / (SELECT COUNT(*) FROM core_orders) AS overall
    FROM views v CROSS JOIN catalogue t LEFT JOIN det_orders d ON d.order_id = v.order_id AND d.exception_type = t.exception_type
    GROUP BY 1, 2, 3, 4, 5
)
SELECT exception_type, dimension_a, value_a, dimension_b, value_b, orders, affected_orders, affected_orders / orders AS rate,
       CASE WHEN overall > 0 THEN affected_orders / orders / overall END AS lift
FROM rated
