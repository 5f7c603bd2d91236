SELECT s.fulfillment_center, CAST(date_trunc('month', s.ship_date) AS DATE) AS month, COUNT(*) AS shipments,
       COUNT(*) FILTER (WHERE s.ship_date > o.promised_ship_date) AS late,
       COUNT(*) FILTER (WHERE s.shipment_id IN (SELECT source_record_id FROM d_partial_ship)) AS short,
       ROUND(COUNT(*) FILTER (WHERE s.ship_date > o.promised_ship_date) / COUNT(*), 4) AS late_rate,
       ROUND(COUNT(*) FILTER (WHERE s.shipment_id IN (SELECT source_record_id FROM d_partial_ship)) / COUNT(*), 4) AS short_rate
FROM core_shipments s JOIN core_orders o USING (order_id) GROUP BY 1, 2
