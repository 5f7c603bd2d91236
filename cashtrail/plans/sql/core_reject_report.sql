, rejects AS (
    SELECT 'customers' AS table_name, CASE
        WHEN source_row_number > 1 THEN 'repeat'
        WHEN customer_id IS NULL OR customer_name IS NULL OR region IS NULL OR segment IS NULL THEN 'missing_field'
        WHEN segment NOT IN ('Standard', 'Strategic') THEN 'domain' END AS reason
    FROM stg_customers
    UNION ALL SELECT 'products', CASE
        WHEN source_row_number > 1 THEN 'repeat'
        WHEN product_id IS NULL OR product_name IS NULL OR category IS NULL OR list_price IS NULL THEN 'missing_field'
        WHEN list_price < 0 THEN 'domain' END
    FROM stg_products
    UNION ALL SELECT 'contracts', CASE
        WHEN source_row_number > 1 THEN 'repeat'
        WHEN contract_id IS NULL OR customer_id IS NULL OR payment_terms_days IS NULL OR max_discount_pct IS NULL
             OR sla_fulfillment_days IS NULL OR status IS NULL THEN 'missing_field'
        WHEN NOT (payment_terms_days > 0 AND max_discount_pct BETWEEN 0 AND 100 AND sla_fulfillment_days > 0) THEN 'domain'
        WHEN NOT EXISTS (SELECT 1 FROM core_customers c WHERE c.customer_id = s.customer_id) THEN 'parent_missing' END
    FROM stg_contracts s
    UNION ALL SELECT 'orders', CASE
        WHEN exact_row_number > 1 THEN 'repeat'
        WHEN order_id IS NULL OR customer_id IS NULL OR contract_id IS NULL OR order_date IS NULL
             OR discount_pct_applied IS NULL OR promised_ship_date IS NULL OR order_status IS NULL THEN 'missing_field'
        WHEN NOT (discount_pct_applied >= 0 AND promised_ship_date >= order_date) THEN 'domain'
        WHEN NOT EXISTS (SELECT 1 FROM core_customers c WHERE c.customer_id = s.customer_id)
             OR NOT EXISTS (SELECT 1 FROM core_contracts k WHERE k.contract_id = s.contract_id AND k.customer_id = s.customer_id) THEN 'parent_missing' END
    FROM stg_orders s
    UNION ALL SELECT 'order_items', CASE
        WHEN source_row_number > 1 THEN 'repeat'
        WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity_ordered IS NULL
             OR unit_price_at_order IS NULL OR line_total IS NULL THEN 'missing_field'
        WHEN NOT (quantity_ordered > 0 AND unit_price_at_order >= 0 AND line_total >= 0) THEN 'domain'
        WHEN NOT EXISTS (SELECT 1 FROM core_orders o WHERE o.order_id = s.order_id)
             OR NOT EXISTS (SELECT 1 FROM core_products p WHERE p.product_id = s.product_id) THEN 'parent_missing' END
    FROM stg_order_items s
    UNION ALL SELECT 'shipments', CASE
        WHEN source_row_number > 1 THEN 'repeat'
        WHEN shipment_id IS NULL OR order_id IS NULL OR fulfillment_center IS NULL OR ship_date IS NULL
             OR quantity_shipped IS NULL OR status IS NULL THEN 'missing_field'
        WHEN NOT (quantity_shipped > 0) THEN 'domain'
        WHEN NOT EXISTS (SELECT 1 FROM core_orders o WHERE o.order_id = s.order_id) THEN 'parent_missing' END
    FROM stg_shipments s
    UNION ALL SELECT 'invoices', CASE
        WHEN exact_row_number > 1 THEN 'repeat'
        WHEN invoice_id IS NULL OR order_id IS NULL OR invoice_date IS NULL OR invoice_amount IS NULL
             OR expected_amount IS NULL OR due_date IS NULL OR status IS NULL THEN 'missing_field'
        WHEN NOT (invoice_amount >= 0 AND expected_amount >= 0 AND due_date >= invoice_date) THEN 'domain'
        WHEN NOT EXISTS (SELECT 1 FROM core_orders o WHERE o.order_id = s.order_id) THEN 'parent_missing' END
    FROM stg_invoices s
    UNION ALL SELECT 'payments', CASE
        WHEN source_row_number > 1 THEN 'repeat'
        WHEN payment_id IS NULL OR invoice_id IS NULL OR payment_date IS NULL OR payment_amount IS NULL
             OR status IS NULL THEN 'missing_field'
        WHEN NOT (payment_amount >= 0) THEN 'domain'
        WHEN NOT EXISTS (SELECT 1 FROM core_invoices i WHERE i.invoice_id = s.invoice_id) THEN 'parent_missing' END
    FROM stg_payments s
)
SELECT table_name, reason, COUNT(*) AS rows FROM rejects WHERE reason IS NOT NULL GROUP BY 1, 2
