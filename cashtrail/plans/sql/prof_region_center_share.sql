SELECT cu.region, s.fulfillment_center, COUNT(*) AS shipments,
       ROUND(COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY cu.region), 3) AS share
FROM core_shipments s JOIN core_orders o USING (order_id) JOIN core_customers cu ON cu.customer_id = o.customer_id
GROUP BY 1, 2
