SELECT 'customers' AS table_name, column_name, (SELECT COUNT(*) FROM raw_customers) AS rows_loaded, COUNT(value) AS filled_values,
       COALESCE(SUM(LENGTH(value)), 0) AS characters
FROM (SELECT unnest(['customer_id', 'customer_name', 'region', 'segment', 'signup_date', 'created_at']) AS column_name,
             unnest([NULLIF(customer_id, ''), NULLIF(customer_name, ''), NULLIF(region, ''), NULLIF(segment, ''), NULLIF(signup_date, ''), NULLIF(created_at, '')]) AS value FROM raw_customers) GROUP BY 1, 2
UNION ALL
SELECT 'contracts' AS table_name, column_name, (SELECT COUNT(*) FROM raw_contracts) AS rows_loaded, COUNT(value) AS filled_values,
       COALESCE(SUM(LENGTH(value)), 0) AS characters
FROM (SELECT unnest(['contract_id', 'customer_id', 'contract_start_date', 'contract_end_date', 'payment_terms_days', 'max_discount_pct', 'sla_fulfillment_days', 'status']) AS column_name,
             unnest([NULLIF(contract_id, ''), NULLIF(customer_id, ''), NULLIF(contract_start_date, ''), NULLIF(contract_end_date, ''), NULLIF(payment_terms_days, ''), NULLIF(max_discount_pct, ''), NULLIF(sla_fulfillment_days, ''), NULLIF(status, '')]) AS value FROM raw_contracts) GROUP BY 1, 2
UNION ALL
SELECT 'products' AS table_name, column_name, (SELECT COUNT(*) FROM raw_products) AS rows_loaded, COUNT(value) AS filled_values,
       COALESCE(SUM(LENGTH(value)), 0) AS characters
FROM (SELECT unnest(['product_id', 'product_name', 'category', 'list_price', 'created_at']) AS column_name,
             unnest([NULLIF(product_id, ''), NULLIF(product_name, ''), NULLIF(category, ''), NULLIF(list_price, ''), NULLIF(created_at, '')]) AS value FROM raw_products) GROUP BY 1, 2
UNION ALL
SELECT 'orders' AS table_name, column_name, (SELECT COUNT(*) FROM raw_orders) AS rows_loaded, COUNT(value) AS filled_values,
       COALESCE(SUM(LENGTH(value)), 0) AS characters
FROM (SELECT unnest(['order_id', 'customer_id', 'contract_id', 'order_date', 'discount_pct_applied', 'promised_ship_date', 'order_status', 'created_at']) AS column_name,
             unnest([NULLIF(order_id, ''), NULLIF(customer_id, ''), NULLIF(contract_id, ''), NULLIF(order_date, ''), NULLIF(discount_pct_applied, ''), NULLIF(promised_ship_date, ''), NULLIF(order_status, ''), NULLIF(created_at, '')]) AS value FROM raw_orders) GROUP BY 1, 2
UNION ALL
SELECT 'order_items' AS table_name, column_name, (SELECT COUNT(*) FROM raw_order_items) AS rows_loaded, COUNT(value) AS filled_values,
       COALESCE(SUM(LENGTH(value)), 0) AS characters
FROM (SELECT unnest(['order_item_id', 'order_id', 'product_id', 'quantity_ordered', 'unit_price_at_order', 'line_total']) AS column_name,
             unnest([NULLIF(order_item_id, ''), NULLIF(order_id, ''), NULLIF(product_id, ''), NULLIF(quantity_ordered, ''), NULLIF(unit_price_at_order, ''), NULLIF(line_total, '')]) AS value FROM raw_order_items) GROUP BY 1, 2
UNION ALL
SELECT 'shipments' AS table_name, column_name, (SELECT COUNT(*) FROM raw_shipments) AS rows_loaded, COUNT(value) AS filled_values,
       COALESCE(SUM(LENGTH(value)), 0) AS characters
FROM (SELECT unnest(['shipment_id', 'order_id', 'fulfillment_center', 'ship_date', 'quantity_shipped', 'status']) AS column_name,
             unnest([NULLIF(shipment_id, ''), NULLIF(order_id, ''), NULLIF(fulfillment_center, ''), NULLIF(ship_date, ''), NULLIF(quantity_shipped, ''), NULLIF(status, '')]) AS value FROM raw_shipments) GROUP BY 1, 2
UNION ALL
SELECT 'invoices' AS table_name, column_name, (SELECT COUNT(*) FROM raw_invoices) AS rows_loaded, COUNT(value) AS filled_values,
       COALESCE(SUM(LENGTH(value)), 0) AS characters
FROM (SELECT unnest(['invoice_id', 'order_id', 'invoice_date', 'invoice_amount', 'expected_amount', 'due_date', 'status']) AS column_name,
             unnest([NULLIF(invoice_id, ''), NULLIF(order_id, ''), NULLIF(invoice_date, ''), NULLIF(invoice_amount, ''), NULLIF(expected_amount, ''), NULLIF(due_date, ''), NULLIF(status, '')]) AS value FROM raw_invoices) GROUP BY 1, 2
UNION ALL
SELECT 'payments' AS table_name, column_name, (SELECT COUNT(*) FROM raw_payments) AS rows_loaded, COUNT(value) AS filled_values,
       COALESCE(SUM(LENGTH(value)), 0) AS characters
FROM (SELECT unnest(['payment_id', 'invoice_id', 'payment_date', 'payment_amount', 'status']) AS column_name,
             unnest([NULLIF(payment_id, ''), NULLIF(invoice_id, ''), NULLIF(payment_date, ''), NULLIF(payment_amount, ''), NULLIF(status, '')]) AS value FROM raw_payments) GROUP BY 1, 2
UNION ALL
SELECT 'ground_truth' AS table_name, column_name, (SELECT COUNT(*) FROM raw_ground_truth) AS rows_loaded, COUNT(value) AS filled_values,
       COALESCE(SUM(LENGTH(value)), 0) AS characters
FROM (SELECT unnest(['ground_truth_id', 'category', 'exception_type', 'source_table', 'source_record_id', 'planted_condition', 'expected_financial_impact', 'generation_timestamp']) AS column_name,
             unnest([NULLIF(ground_truth_id, ''), NULLIF(category, ''), NULLIF(exception_type, ''), NULLIF(source_table, ''), NULLIF(source_record_id, ''), NULLIF(planted_condition, ''), NULLIF(expected_financial_impact, ''), NULLIF(generation_timestamp, '')]) AS value FROM raw_ground_truth) GROUP BY 1, 2
