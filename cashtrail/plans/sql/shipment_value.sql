SELECT shipment_id, order_id, customer_id, fulfillment_center, ship_date, quantity_shipped, CAST(ordered_quantity AS DECIMAL(24,2)) AS ordered_quantity, CAST(order_value AS DECIMAL(26,2)) AS order_value FROM sv
