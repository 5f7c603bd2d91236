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

, counts AS (
    SELECT exception_type, COUNT(*) FILTER (WHERE result = 'TP') AS tp, COUNT(*) FILTER (WHERE result = 'FP') AS fp,
           COUNT(*) FILTER (WHERE result = 'FN') AS fn
    FROM detail GROUP BY 1
)
SELECT c.exception_type, COALESCE(tp, 0) AS true_positives, COALESCE(fp, 0) AS false_positives,
       COALESCE(fn, 0) AS false_negatives, COALESCE(tp + fn, 0) AS ground_truth_cases, COALESCE(tp + fp, 0) AS detected_cases,
       CASE WHEN COALESCE(tp, 0) + COALESCE(fp, 0) = 0 THEN NULL ELSE ROUND(COALESCE(tp, 0) / (COALESCE(tp, 0) + COALESCE(fp, 0)), 4) END AS precision,
       CASE WHEN COALESCE(tp, 0) + COALESCE(fn, 0) = 0 THEN NULL ELSE ROUND(COALESCE(tp, 0) / (COALESCE(tp, 0) + COALESCE(fn, 0)), 4) END AS recall,
       CASE WHEN COALESCE(tp + fp + fn, 0) = 0 THEN NULL
            ELSE ROUND(2 * COALESCE(tp, 0) / (2 * COALESCE(tp, 0) + COALESCE(fp, 0) + COALESCE(fn, 0)), 4) END AS f1
FROM catalogue c LEFT JOIN counts n ON n.exception_type = c.exception_type ORDER BY c.type_order
