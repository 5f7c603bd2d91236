, j AS (
    SELECT o.order_id, k.payment_terms_days, l.lines_total, l.ordered, s.first_ship, s.shipped
    FROM core_orders o LEFT JOIN core_contracts k ON k.contract_id = o.contract_id
    LEFT JOIN (SELECT order_id, SUM(line_total) AS lines_total, SUM(quantity_ordered) AS ordered FROM core_order_items GROUP BY 1) l ON l.order_id = o.order_id
    LEFT JOIN (SELECT order_id, MIN(ship_date) AS first_ship, SUM(quantity_shipped) AS shipped FROM core_shipments GROUP BY 1) s ON s.order_id = o.order_id
), r AS (
    SELECT *, CASE WHEN first_ship IS NULL THEN 'no_shipment' WHEN lines_total IS NULL THEN 'no_lines'
                   WHEN shipped <> ordered THEN 'shipped_ne_ordered' END AS reject_reason FROM j
)
SELECT order_id, reject_reason IS NULL AS billable,
       CASE WHEN reject_reason IS NULL THEN CAST(lines_total AS DECIMAL(26,2)) END AS invoice_amount,
       CASE WHEN reject_reason IS NULL THEN first_ship END AS invoice_date,
       CASE WHEN reject_reason IS NULL THEN first_ship + payment_terms_days END AS due_date,
       reject_reason
FROM r
