, firsts AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY order_id NULLS LAST, fulfillment_center NULLS LAST,
                                                ship_date NULLS LAST, quantity_shipped NULLS LAST, status NULLS LAST) AS rn
                   FROM raw_shipments WHERE shipment_id IS NOT NULL) WHERE rn = 1
), typed AS (
    SELECT shipment_id, order_id,
           CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND ship_date <> '0000-00-00' THEN TRY_CAST(ship_date AS DATE) END AS ship_date,
           CASE WHEN regexp_full_match(quantity_shipped, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(quantity_shipped AS DECIMAL(14,2)) END AS qty
    FROM firsts
)
SELECT t.shipment_id, t.order_id, o.customer_id, t.ship_date, o.promised_ship_date,
       CAST(t.ship_date - o.promised_ship_date AS INTEGER) AS days_late
FROM typed t JOIN core_orders o USING (order_id)
WHERE t.ship_date IS NOT NULL AND t.qty > 0 AND t.ship_date > o.promised_ship_date
