SELECT constraint_name, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 'customers_pk_unique' AS constraint_name, COUNT(customer_id) - COUNT(DISTINCT customer_id) AS violations FROM core_customers
    UNION ALL SELECT 'customers_not_null', COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_name IS NULL OR region IS NULL OR segment IS NULL) FROM core_customers
    UNION ALL SELECT 'customers_segment_domain', COUNT(*) FILTER (WHERE NOT COALESCE(segment IN ('Standard', 'Strategic'), FALSE)) FROM core_customers
    UNION ALL SELECT 'contracts_pk_unique' AS constraint_name, COUNT(contract_id) - COUNT(DISTINCT contract_id) AS violations FROM core_contracts
    UNION ALL SELECT 'contracts_not_null', COUNT(*) FILTER (WHERE contract_id IS NULL OR customer_id IS NULL OR payment_terms_days IS NULL OR max_discount_pct IS NULL OR sla_fulfillment_days IS NULL OR status IS NULL) FROM core_contracts
    UNION ALL SELECT 'contracts_terms_positive', COUNT(*) FILTER (WHERE NOT COALESCE(payment_terms_days > 0, FALSE)) FROM core_contracts
    UNION ALL SELECT 'contracts_discount_range', COUNT(*) FILTER (WHERE NOT COALESCE(max_discount_pct BETWEEN 0 AND 100, FALSE)) FROM core_contracts
    UNION ALL SELECT 'contracts_sla_positive', COUNT(*) FILTER (WHERE NOT COALESCE(sla_fulfillment_days > 0, FALSE)) FROM core_contracts
    UNION ALL SELECT 'contracts_fk_customers', COUNT(*) FROM core_contracts c WHERE NOT EXISTS (SELECT 1 FROM core_customers x WHERE x.customer_id = c.customer_id)
    UNION ALL SELECT 'products_pk_unique' AS constraint_name, COUNT(product_id) - COUNT(DISTINCT product_id) AS violations FROM core_products
    UNION ALL SELECT 'products_not_null', COUNT(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL OR category IS NULL OR list_price IS NULL) FROM core_products
    UNION ALL SELECT 'products_price_non_negative', COUNT(*) FILTER (WHERE NOT COALESCE(list_price >= 0, FALSE)) FROM core_products
    UNION ALL SELECT 'orders_pk_unique' AS constraint_name, COUNT(order_id) - COUNT(DISTINCT order_id) AS violations FROM core_orders
    UNION ALL SELECT 'orders_not_null', COUNT(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR contract_id IS NULL OR order_date IS NULL OR discount_pct_applied IS NULL OR promised_ship_date IS NULL OR order_status IS NULL) FROM core_orders
    UNION ALL SELECT 'orders_discount_non_negative', COUNT(*) FILTER (WHERE NOT COALESCE(discount_pct_applied >= 0, FALSE)) FROM core_orders
    UNION ALL SELECT 'orders_promised_after_order', COUNT(*) FILTER (WHERE NOT COALESCE(promised_ship_date >= order_date, FALSE)) FROM core_orders
    UNION ALL SELECT 'orders_fk_customers', COUNT(*) FROM core_orders c WHERE NOT EXISTS (SELECT 1 FROM core_customers x WHERE x.customer_id = c.customer_id)
    UNION ALL SELECT 'orders_fk_contracts', COUNT(*) FROM core_orders c WHERE NOT EXISTS (SELECT 1 FROM core_contracts x WHERE x.contract_id = c.contract_id AND x.customer_id = c.customer_id)
    UNION ALL SELECT 'order_items_pk_unique' AS constraint_name, COUNT(order_item_id) - COUNT(DISTINCT order_item_id) AS violations FROM core_order_items
    UNION ALL SELECT 'order_items_not_null', COUNT(*) FILTER (WHERE order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity_ordered IS NULL OR unit_price_at_order IS NULL OR line_total IS NULL) FROM core_order_items
    UNION ALL SELECT 'order_items_quantity_positive', COUNT(*) FILTER (WHERE NOT COALESCE(quantity_ordered > 0, FALSE)) FROM core_order_items
    UNION ALL SELECT 'order_items_price_non_negative', COUNT(*) FILTER (WHERE NOT COALESCE(unit_price_at_order >= 0, FALSE)) FROM core_order_items
    UNION ALL SELECT 'order_items_total_non_negative', COUNT(*) FILTER (WHERE NOT COALESCE(line_total >= 0, FALSE)) FROM core_order_items
    UNION ALL SELECT 'order_items_fk_orders', COUNT(*) FROM core_order_items c WHERE NOT EXISTS (SELECT 1 FROM core_orders x WHERE x.order_id = c.order_id)
    UNION ALL SELECT 'order_items_fk_products', COUNT(*) FROM core_order_items c WHERE NOT EXISTS (SELECT 1 FROM core_products x WHERE x.product_id = c.product_id)
    UNION ALL SELECT 'shipments_pk_unique' AS constraint_name, COUNT(shipment_id) - COUNT(DISTINCT shipment_id) AS violations FROM core_shipments
    UNION ALL SELECT 'shipments_not_null', COUNT(*) FILTER (WHERE shipment_id IS NULL OR order_id IS NULL OR fulfillment_center IS NULL OR ship_date IS NULL OR quantity_shipped IS NULL OR status IS NULL) FROM core_shipments
    UNION ALL SELECT 'shipments_quantity_positive', COUNT(*) FILTER (WHERE NOT COALESCE(quantity_shipped > 0, FALSE)) FROM core_shipments
    UNION ALL SELECT 'shipments_fk_orders', COUNT(*) FROM core_shipments c WHERE NOT EXISTS (SELECT 1 FROM core_orders x WHERE x.order_id = c.order_id)
    UNION ALL SELECT 'invoices_pk_unique' AS constraint_name, COUNT(invoice_id) - COUNT(DISTINCT invoice_id) AS violations FROM core_invoices
    UNION ALL SELECT 'invoices_not_null', COUNT(*) FILTER (WHERE invoice_id IS NULL OR order_id IS NULL OR invoice_date IS NULL OR invoice_amount IS NULL OR expected_amount IS NULL OR due_date IS NULL OR status IS NULL) FROM core_invoices
    UNION ALL SELECT 'invoices_amount_non_negative', COUNT(*) FILTER (WHERE NOT COALESCE(invoice_amount >= 0, FALSE)) FROM core_invoices
    UNION ALL SELECT 'invoices_expected_non_negative', COUNT(*) FILTER (WHERE NOT COALESCE(expected_amount >= 0, FALSE)) FROM core_invoices
    UNION ALL SELECT 'invoices_due_after_invoice', COUNT(*) FILTER (WHERE NOT COALESCE(due_date >= invoice_date, FALSE)) FROM core_invoices
    UNION ALL SELECT 'invoices_fk_orders', COUNT(*) FROM core_invoices c WHERE NOT EXISTS (SELECT 1 FROM core_orders x WHERE x.order_id = c.order_id)
    UNION ALL SELECT 'payments_pk_unique' AS constraint_name, COUNT(payment_id) - COUNT(DISTINCT payment_id) AS violations FROM core_payments
    UNION ALL SELECT 'payments_not_null', COUNT(*) FILTER (WHERE payment_id IS NULL OR invoice_id IS NULL OR payment_date IS NULL OR payment_amount IS NULL OR status IS NULL) FROM core_payments
    UNION ALL SELECT 'payments_amount_non_negative', COUNT(*) FILTER (WHERE NOT COALESCE(payment_amount >= 0, FALSE)) FROM core_payments
    UNION ALL SELECT 'payments_fk_invoices', COUNT(*) FROM core_payments c WHERE NOT EXISTS (SELECT 1 FROM core_invoices x WHERE x.invoice_id = c.invoice_id)
    UNION ALL SELECT 'detected_exceptions_severity_domain', COUNT(*) FILTER (WHERE NOT COALESCE(severity IN ('Critical', 'High', 'Medium', 'Low'), FALSE)) FROM dets
    UNION ALL SELECT 'detected_exceptions_confidence_range', COUNT(*) FILTER (WHERE NOT COALESCE(confidence BETWEEN 0 AND 1, FALSE)) FROM dets
    UNION ALL SELECT 'detected_exceptions_key_unique', COUNT(*) - COUNT(DISTINCT detection_key) FROM dets
)
