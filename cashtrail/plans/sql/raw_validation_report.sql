SELECT * FROM (
    SELECT 'orders_exact_duplicates' AS check_name, (SELECT COUNT(*) FROM raw_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS violations
    UNION ALL SELECT 'invoices_exact_duplicates', (SELECT COUNT(*) FROM raw_invoices) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_invoices))
    UNION ALL SELECT 'orphan_order_items', (SELECT COUNT(*) FROM raw_order_items i WHERE NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id))
    UNION ALL SELECT 'orphan_invoices', (SELECT COUNT(*) FROM raw_invoices i WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id))
    UNION ALL SELECT 'missing_customer_names', (SELECT COUNT(*) FROM raw_customers WHERE NULLIF(TRIM(customer_name), '') IS NULL)
    UNION ALL SELECT 'negative_quantities', (SELECT COUNT(*) FROM raw_order_items WHERE regexp_full_match(quantity_ordered, '-?[0-9]+') AND TRY_CAST(quantity_ordered AS DECIMAL(38,0)) < 0)
    UNION ALL SELECT 'sentinel_order_dates', (SELECT COUNT(*) FROM raw_orders WHERE order_date = '0000-00-00')
    UNION ALL SELECT 'ground_truth_total', (SELECT COUNT(*) FROM raw_ground_truth)
)
