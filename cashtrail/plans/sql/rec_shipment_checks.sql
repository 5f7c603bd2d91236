, s AS (SELECT s.*, o.order_date, o.promised_ship_date FROM core_shipments s JOIN core_orders o USING (order_id)),
q AS (SELECT sh.order_id, sh.shipped, COALESCE(li.ordered, 0) AS ordered
      FROM (SELECT order_id, SUM(quantity_shipped) AS shipped FROM core_shipments GROUP BY 1) sh
      LEFT JOIN (SELECT order_id, SUM(quantity_ordered) AS ordered FROM core_order_items GROUP BY 1) li USING (order_id))
SELECT * FROM (
    SELECT 'late' AS check_name, (SELECT COUNT(*) FROM s WHERE ship_date > promised_ship_date) AS violations
    UNION ALL SELECT 'not_after_order', (SELECT COUNT(*) FROM s WHERE ship_date <= order_date)
    UNION ALL SELECT 'qty_mismatch', (SELECT COUNT(*) FROM q WHERE shipped <> ordered)
)
