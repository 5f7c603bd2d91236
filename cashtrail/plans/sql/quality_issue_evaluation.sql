, m AS (
    SELECT customer_id, region, segment,
           array_to_string(list_filter(string_split(regexp_replace(replace(lower(customer_name), 'ß', 'ss'), '[^\p{L}\p{M}\p{Nd} ]', '', 'g'), ' '),
                                       lambda w: w <> '' AND w NOT IN ('inc', 'incorporated', 'llc', 'ltd', 'co', 'corp', 'gmbh', 'sa')), ' ') AS norm_name
    FROM stg_customers WHERE source_row_number = 1 AND customer_name IS NOT NULL
)
, found AS (
    SELECT DISTINCT * FROM (
        SELECT 'duplicate_raw_row' AS issue_type, 'orders' AS source_table, order_id AS id FROM (SELECT *, COUNT(*) AS n FROM raw_orders GROUP BY ALL) WHERE n > 1
        UNION ALL SELECT 'duplicate_raw_row', 'invoices', invoice_id FROM (SELECT *, COUNT(*) AS n FROM raw_invoices GROUP BY ALL) WHERE n > 1
        UNION ALL SELECT 'orphan_reference', 'order_items', order_item_id FROM raw_order_items i
            WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id)
        UNION ALL SELECT 'orphan_reference', 'invoices', invoice_id FROM raw_invoices i
            WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
        UNION ALL SELECT 'missing_required_field', 'customers', customer_id FROM raw_customers WHERE COALESCE(TRIM(customer_name), '') = ''
        UNION ALL SELECT 'malformed_field', 'order_items', order_item_id FROM raw_order_items
            WHERE regexp_full_match(quantity_ordered, '-[0-9]+(\.[0-9]+)?') AND TRY_CAST(quantity_ordered AS DOUBLE) < 0
        UNION ALL SELECT 'malformed_field', 'orders', order_id FROM raw_orders WHERE order_date = '0000-00-00'
        UNION ALL SELECT 'near_duplicate_customer', 'customers', b.customer_id FROM m a JOIN m b ON a.norm_name = b.norm_name
            AND a.region = b.region AND a.segment = b.segment AND a.customer_id < b.customer_id
    ) WHERE id IS NOT NULL
),
planted AS (
    SELECT DISTINCT TRIM(exception_type) AS issue_type, TRIM(source_table) AS source_table, TRIM(source_record_id) AS id
    FROM raw_ground_truth WHERE TRIM(category) = 'data_quality_issue'
),
kinds AS (
    SELECT * FROM (VALUES ('duplicate_raw_row', 'orders'), ('duplicate_raw_row', 'invoices'), ('orphan_reference', 'order_items'),
        ('orphan_reference', 'invoices'), ('missing_required_field', 'customers'), ('malformed_field', 'order_items'),
        ('malformed_field', 'orders'), ('near_duplicate_customer', 'customers')) t(issue_type, source_table)
),
counted AS (
    SELECT k.*, (SELECT COUNT(*) FROM planted p WHERE p.issue_type = k.issue_type AND p.source_table = k.source_table) AS planted,
           (SELECT COUNT(*) FROM found f WHERE f.issue_type = k.issue_type AND f.source_table = k.source_table) AS found,
           (SELECT COUNT(*) FROM found f JOIN planted p USING (issue_type, source_table, id)
            WHERE f.issue_type = k.issue_type AND f.source_table = k.source_table) AS matched
    FROM kinds k
)
SELECT issue_type, source_table, planted, found, matched, planted - matched AS missed, found - matched AS unlogged,
       CASE WHEN planted > 0 THEN ROUND(matched / planted, 4) END AS recall
FROM counted
