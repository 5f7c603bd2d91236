SELECT order_id, customer_id, contract_id, order_date, discount_pct_applied, max_discount_pct, sla_fulfillment_days, promised_ship_date, line_count, order_value FROM ov
