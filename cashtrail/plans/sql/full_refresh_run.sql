, truth AS (
    SELECT DISTINCT c.exception_type, g.exception_type AS label, g.source_record_id AS ground_truth_record_id
    FROM stg_ground_truth g JOIN catalogue c ON c.truth_label = g.exception_type
    WHERE g.category = 'business_exception'
),
anchored AS (
    SELECT t.*, t.ground_truth_record_id AS anchor FROM truth t
    WHERE t.label NOT IN ('duplicate_invoice', 'partial_payment', 'overdue_payment', 'duplicate_payment')
    UNION ALL
    SELECT t.*, i.order_id FROM truth t JOIN (SELECT DISTINCT invoice_id, order_id FROM raw_invoices) i
        ON i.invoice_id = t.ground_truth_record_id WHERE t.label = 'duplicate_invoice'
    UNION ALL
    SELECT t.*, p.invoice_id FROM truth t JOIN (SELECT DISTINCT payment_id, invoice_id FROM raw_payments) p
        ON p.payment_id = t.ground_truth_record_id
    WHERE t.label IN ('partial_payment', 'overdue_payment', 'duplicate_payment')
),
matched AS (
    SELECT DISTINCT a.exception_type, a.ground_truth_record_id, d.detection_key, d.source_record_id AS detected_record_id,
           d.gross_exposure, d.estimated_recoverable
    FROM anchored a JOIN dets d ON d.exception_type = a.exception_type AND d.source_record_id = a.anchor
),
detail AS (
    SELECT exception_type, ground_truth_record_id, detection_key, detected_record_id, 'TP' AS result,
           gross_exposure, estimated_recoverable FROM matched
    UNION ALL
    SELECT t.exception_type, t.ground_truth_record_id, NULL, NULL, 'FN', NULL, NULL FROM truth t
    WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.exception_type = t.exception_type
                      AND m.ground_truth_record_id = t.ground_truth_record_id)
    UNION ALL
    SELECT d.exception_type, NULL, d.detection_key, d.source_record_id, 'FP', d.gross_exposure, d.estimated_recoverable
    FROM dets d WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.detection_key = d.detection_key)
)
SELECT layer, table_name, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'raw' AS layer, 'customers' AS table_name, (SELECT COUNT(*) FROM raw_customers) AS row_count
    UNION ALL SELECT 'raw' AS layer, 'contracts' AS table_name, (SELECT COUNT(*) FROM raw_contracts) AS row_count
    UNION ALL SELECT 'raw' AS layer, 'products' AS table_name, (SELECT COUNT(*) FROM raw_products) AS row_count
    UNION ALL SELECT 'raw' AS layer, 'orders' AS table_name, (SELECT COUNT(*) FROM raw_orders) AS row_count
    UNION ALL SELECT 'raw' AS layer, 'order_items' AS table_name, (SELECT COUNT(*) FROM raw_order_items) AS row_count
    UNION ALL SELECT 'raw' AS layer, 'shipments' AS table_name, (SELECT COUNT(*) FROM raw_shipments) AS row_count
    UNION ALL SELECT 'raw' AS layer, 'invoices' AS table_name, (SELECT COUNT(*) FROM raw_invoices) AS row_count
    UNION ALL SELECT 'raw' AS layer, 'payments' AS table_name, (SELECT COUNT(*) FROM raw_payments) AS row_count
    UNION ALL SELECT 'raw' AS layer, 'ground_truth' AS table_name, (SELECT COUNT(*) FROM raw_ground_truth) AS row_count
    UNION ALL SELECT 'staging', 'customers', (SELECT COUNT(*) FROM stg_customers)
    UNION ALL SELECT 'staging', 'contracts', (SELECT COUNT(*) FROM stg_contracts)
    UNION ALL SELECT 'staging', 'products', (SELECT COUNT(*) FROM stg_products)
    UNION ALL SELECT 'staging', 'orders', (SELECT COUNT(*) FROM stg_orders)
    UNION ALL SELECT 'staging', 'order_items', (SELECT COUNT(*) FROM stg_order_items)
    UNION ALL SELECT 'staging', 'shipments', (SELECT COUNT(*) FROM stg_shipments)
    UNION ALL SELECT 'staging', 'invoices', (SELECT COUNT(*) FROM stg_invoices)
    UNION ALL SELECT 'staging', 'payments', (SELECT COUNT(*) FROM stg_payments)
    UNION ALL SELECT 'staging', 'ground_truth', (SELECT COUNT(*) FROM stg_ground_truth)
    UNION ALL SELECT 'core', 'customers', (SELECT COUNT(*) FROM core_customers)
    UNION ALL SELECT 'core', 'contracts', (SELECT COUNT(*) FROM core_contracts)
    UNION ALL SELECT 'core', 'products', (SELECT COUNT(*) FROM core_products)
    UNION ALL SELECT 'core', 'orders', (SELECT COUNT(*) FROM core_orders)
    UNION ALL SELECT 'core', 'order_items', (SELECT COUNT(*) FROM core_order_items)
    UNION ALL SELECT 'core', 'shipments', (SELECT COUNT(*) FROM core_shipments)
    UNION ALL SELECT 'core', 'invoices', (SELECT COUNT(*) FROM core_invoices)
    UNION ALL SELECT 'core', 'payments', (SELECT COUNT(*) FROM core_payments)
    UNION ALL SELECT 'analytics', 'detected_exceptions', (SELECT COUNT(*) FROM dets)
    UNION ALL SELECT 'analytics', 'detection_evaluation_detail', (SELECT COUNT(*) FROM detail)
    UNION ALL SELECT 'analytics', 'exception_cases', (SELECT COUNT(*) FROM banded)
    UNION ALL SELECT 'analytics', 'exception_evidence', (SELECT COUNT(*) FROM banded)
    UNION ALL SELECT 'analytics', 'case_contributing_factors', (SELECT COUNT(*) FROM factors)
    UNION ALL SELECT 'analytics', 'contributing_factor_summary', (SELECT COUNT(*) FROM factor_summary)
    UNION ALL SELECT 'analytics', 'case_outcomes', (SELECT COUNT(*) FROM outcomes)
    UNION ALL SELECT 'analytics', 'exception_cases_simulated', (SELECT COUNT(*) FROM sim_cases)
    UNION ALL SELECT 'analytics', 'detection_evaluation_summary', (SELECT COUNT(*) FROM catalogue)
)
