SELECT t.table_name, r.raw_rows, t.staging_rows, t.flagged_rows FROM (
    SELECT 'customers' AS table_name, COUNT(*) AS staging_rows, COUNT(*) FILTER (WHERE dq_missing_customer_name OR dq_invalid_signup_date) AS flagged_rows FROM stg_customers
    UNION ALL SELECT 'contracts', COUNT(*), COUNT(*) FILTER (WHERE dq_invalid_payment_terms OR dq_invalid_discount OR dq_invalid_sla) FROM stg_contracts
    UNION ALL SELECT 'products', COUNT(*), COUNT(*) FILTER (WHERE dq_invalid_list_price) FROM stg_products
    UNION ALL SELECT 'orders', COUNT(*), COUNT(*) FILTER (WHERE dq_invalid_order_date OR dq_invalid_discount) FROM stg_orders
    UNION ALL SELECT 'order_items', COUNT(*), COUNT(*) FILTER (WHERE dq_negative_quantity OR dq_orphan_product) FROM stg_order_items
    UNION ALL SELECT 'shipments', COUNT(*), COUNT(*) FILTER (WHERE dq_negative_quantity) FROM stg_shipments
    UNION ALL SELECT 'invoices', COUNT(*), COUNT(*) FILTER (WHERE dq_orphan_order) FROM stg_invoices
    UNION ALL SELECT 'payments', COUNT(*), COUNT(*) FILTER (WHERE dq_orphan_invoice) FROM stg_payments
    UNION ALL SELECT 'ground_truth', COUNT(*), 0 FROM stg_ground_truth
) t JOIN (
    SELECT 'customers' AS table_name, COUNT(*) AS raw_rows FROM raw_customers
    UNION ALL SELECT 'contracts', COUNT(*) FROM raw_contracts
    UNION ALL SELECT 'products', COUNT(*) FROM raw_products
    UNION ALL SELECT 'orders', COUNT(*) FROM raw_orders
    UNION ALL SELECT 'order_items', COUNT(*) FROM raw_order_items
    UNION ALL SELECT 'shipments', COUNT(*) FROM raw_shipments
    UNION ALL SELECT 'invoices', COUNT(*) FROM raw_invoices
    UNION ALL SELECT 'payments', COUNT(*) FROM raw_payments
    UNION ALL SELECT 'ground_truth', COUNT(*) FROM raw_ground_truth
) r USING (table_name)
