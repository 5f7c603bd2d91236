-- Reference definitions of the staging, core and analytics layers in plain SQL
-- (DuckDB dialect), written independently of the DataFrame code so tests can
-- compare the two.  Parameters are the defaults: as-of 2026-08-31, payment cut
-- 2026-09-12, grace 7 days, recurrence 30 days, cases opened 2026-09-01 00:00.
stg_customers AS (
    SELECT customer_id,
           NULLIF(TRIM(customer_name), '') AS customer_name,
           NULLIF(TRIM(region), '') AS region,
           NULLIF(TRIM(segment), '') AS segment,
           CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND signup_date <> '0000-00-00'
                THEN TRY_CAST(signup_date AS DATE) END AS signup_date,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND LEFT(created_at, 10) <> '0000-00-00'
                THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at,
           NULLIF(TRIM(customer_name), '') IS NULL AS dq_missing_customer_name,
           COALESCE(NOT regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), FALSE) AS dq_invalid_signup_date,
           ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS LAST, region NULLS LAST,
                              segment NULLS LAST, signup_date NULLS LAST, created_at NULLS LAST) AS source_row_number
    FROM raw_customers
),
stg_contracts AS (
    SELECT contract_id, customer_id,
           CASE WHEN regexp_full_match(contract_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND contract_start_date <> '0000-00-00'
                THEN TRY_CAST(contract_start_date AS DATE) END AS contract_start_date,
           CASE WHEN regexp_full_match(contract_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND contract_end_date <> '0000-00-00'
                THEN TRY_CAST(contract_end_date AS DATE) END AS contract_end_date,
           CASE WHEN regexp_full_match(payment_terms_days, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_terms_days AS DECIMAL(30,12)) END AS payment_terms_days,
           CASE WHEN regexp_full_match(max_discount_pct, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(max_discount_pct AS DECIMAL(30,12)) END AS max_discount_pct,
           CASE WHEN regexp_full_match(sla_fulfillment_days, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(sla_fulfillment_days AS DECIMAL(30,12)) END AS sla_fulfillment_days,
           NULLIF(TRIM(status), '') AS status,
           COALESCE(NOT regexp_full_match(payment_terms_days, '-?[0-9]+(\.[0-9]+)?'), FALSE) AS dq_invalid_payment_terms,
           COALESCE(NOT regexp_full_match(max_discount_pct, '-?[0-9]+(\.[0-9]+)?'), FALSE) AS dq_invalid_discount,
           COALESCE(NOT regexp_full_match(sla_fulfillment_days, '-?[0-9]+(\.[0-9]+)?'), FALSE) AS dq_invalid_sla,
           ROW_NUMBER() OVER (PARTITION BY contract_id ORDER BY customer_id NULLS LAST, contract_start_date NULLS LAST,
                              contract_end_date NULLS LAST, payment_terms_days NULLS LAST, max_discount_pct NULLS LAST,
                              sla_fulfillment_days NULLS LAST, status NULLS LAST) AS source_row_number
    FROM raw_contracts
),
stg_products AS (
    SELECT product_id,
           NULLIF(TRIM(product_name), '') AS product_name,
           NULLIF(TRIM(category), '') AS category,
           CASE WHEN regexp_full_match(list_price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(list_price AS DECIMAL(14,2)) END AS list_price,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND LEFT(created_at, 10) <> '0000-00-00'
                THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at,
           COALESCE(NOT regexp_full_match(list_price, '-?[0-9]+(\.[0-9]+)?'), FALSE) AS dq_invalid_list_price,
           ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST, category NULLS LAST,
                              list_price NULLS LAST, created_at NULLS LAST) AS source_row_number
    FROM raw_products
),
stg_orders AS (
    SELECT order_id, customer_id, contract_id,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date <> '0000-00-00'
                THEN TRY_CAST(order_date AS DATE) END AS order_date,
           CASE WHEN regexp_full_match(discount_pct_applied, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(discount_pct_applied AS DECIMAL(8,2)) END AS discount_pct_applied,
           CASE WHEN regexp_full_match(promised_ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND promised_ship_date <> '0000-00-00'
                THEN TRY_CAST(promised_ship_date AS DATE) END AS promised_ship_date,
           NULLIF(TRIM(order_status), '') AS order_status,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND LEFT(created_at, 10) <> '0000-00-00'
                THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at,
           COALESCE(NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), FALSE) AS dq_invalid_order_date,
           COALESCE(NOT regexp_full_match(discount_pct_applied, '-?[0-9]+(\.[0-9]+)?'), FALSE) AS dq_invalid_discount,
           ROW_NUMBER() OVER (PARTITION BY order_id, customer_id, contract_id, order_date, discount_pct_applied,
                              promised_ship_date, order_status, created_at) AS exact_row_number
    FROM raw_orders
),
stg_order_items AS (
    SELECT order_item_id, order_id, product_id,
           CASE WHEN regexp_full_match(quantity_ordered, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(quantity_ordered AS DECIMAL(14,2)) END AS quantity_ordered,
           CASE WHEN regexp_full_match(unit_price_at_order, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price_at_order AS DECIMAL(14,2)) END AS unit_price_at_order,
           CASE WHEN regexp_full_match(line_total, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(line_total AS DECIMAL(16,2)) END AS line_total,
           COALESCE(regexp_full_match(quantity_ordered, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(quantity_ordered AS DECIMAL(38,10)) < 0, FALSE) AS dq_negative_quantity,
           (product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id)) AS dq_orphan_product,
           ROW_NUMBER() OVER (PARTITION BY order_item_id ORDER BY order_id NULLS LAST, product_id NULLS LAST,
                              quantity_ordered NULLS LAST, unit_price_at_order NULLS LAST, line_total NULLS LAST) AS source_row_number
    FROM raw_order_items i
),
stg_shipments AS (
    SELECT shipment_id, order_id,
           NULLIF(TRIM(fulfillment_center), '') AS fulfillment_center,
           CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND ship_date <> '0000-00-00'
                THEN TRY_CAST(ship_date AS DATE) END AS ship_date,
           CASE WHEN regexp_full_match(quantity_shipped, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(quantity_shipped AS DECIMAL(14,2)) END AS quantity_shipped,
           NULLIF(TRIM(status), '') AS status,
           COALESCE(regexp_full_match(quantity_shipped, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(quantity_shipped AS DECIMAL(38,10)) < 0, FALSE) AS dq_negative_quantity,
           ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY order_id NULLS LAST, fulfillment_center NULLS LAST,
                              ship_date NULLS LAST, quantity_shipped NULLS LAST, status NULLS LAST) AS source_row_number
    FROM raw_shipments
),
stg_invoices AS (
    SELECT invoice_id, order_id,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND invoice_date <> '0000-00-00'
                THEN TRY_CAST(invoice_date AS DATE) END AS invoice_date,
           CASE WHEN regexp_full_match(invoice_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(invoice_amount AS DECIMAL(16,2)) END AS invoice_amount,
           CASE WHEN regexp_full_match(expected_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(expected_amount AS DECIMAL(16,2)) END AS expected_amount,
           CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND due_date <> '0000-00-00'
                THEN TRY_CAST(due_date AS DATE) END AS due_date,
           NULLIF(TRIM(status), '') AS status,
           (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)) AS dq_orphan_order,
           ROW_NUMBER() OVER (PARTITION BY invoice_id, order_id, invoice_date, invoice_amount, expected_amount,
                              due_date, status) AS exact_row_number
    FROM raw_invoices i
),
stg_payments AS (
    SELECT payment_id, invoice_id,
           CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND payment_date <> '0000-00-00'
                THEN TRY_CAST(payment_date AS DATE) END AS payment_date,
           CASE WHEN regexp_full_match(payment_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_amount AS DECIMAL(16,2)) END AS payment_amount,
           NULLIF(TRIM(status), '') AS status,
           (invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_invoices r WHERE r.invoice_id = p.invoice_id)) AS dq_orphan_invoice,
           ROW_NUMBER() OVER (PARTITION BY payment_id ORDER BY invoice_id NULLS LAST, payment_date NULLS LAST,
                              payment_amount NULLS LAST, status NULLS LAST) AS source_row_number
    FROM raw_payments p
),
stg_ground_truth AS (
    SELECT ground_truth_id,
           NULLIF(TRIM(category), '') AS category,
           NULLIF(TRIM(exception_type), '') AS exception_type,
           NULLIF(TRIM(source_table), '') AS source_table,
           NULLIF(TRIM(source_record_id), '') AS source_record_id,
           NULLIF(TRIM(planted_condition), '') AS planted_condition,
           CASE WHEN regexp_full_match(expected_financial_impact, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(expected_financial_impact AS DECIMAL(16,2)) END AS expected_financial_impact
    FROM raw_ground_truth
),
core_customers AS (
    SELECT customer_id, customer_name, region, segment, signup_date, created_at
    FROM stg_customers
    WHERE source_row_number = 1 AND customer_id IS NOT NULL AND customer_name IS NOT NULL
      AND region IS NOT NULL AND segment IN ('Standard', 'Strategic')
),
core_products AS (
    SELECT product_id, product_name, category, list_price, created_at
    FROM stg_products
    WHERE source_row_number = 1 AND product_id IS NOT NULL AND product_name IS NOT NULL
      AND category IS NOT NULL AND list_price IS NOT NULL AND list_price >= 0
),
core_contracts AS (
    SELECT contract_id, customer_id, contract_start_date, contract_end_date,
           CAST(ROUND(payment_terms_days) AS INTEGER) AS payment_terms_days,
           CAST(max_discount_pct AS DECIMAL(8,2)) AS max_discount_pct,
           CAST(ROUND(sla_fulfillment_days) AS INTEGER) AS sla_fulfillment_days, status
    FROM stg_contracts c
    WHERE source_row_number = 1 AND contract_id IS NOT NULL AND customer_id IS NOT NULL
      AND payment_terms_days IS NOT NULL AND max_discount_pct IS NOT NULL
      AND sla_fulfillment_days IS NOT NULL AND status IS NOT NULL
      AND payment_terms_days > 0 AND max_discount_pct BETWEEN 0 AND 100 AND sla_fulfillment_days > 0
      AND EXISTS (SELECT 1 FROM core_customers cu WHERE cu.customer_id = c.customer_id)
),
core_orders AS (
    SELECT order_id, customer_id, contract_id, order_date, discount_pct_applied, promised_ship_date,
           order_status, created_at
    FROM stg_orders o
    WHERE exact_row_number = 1 AND order_id IS NOT NULL AND customer_id IS NOT NULL
      AND contract_id IS NOT NULL AND order_date IS NOT NULL AND discount_pct_applied IS NOT NULL
      AND promised_ship_date IS NOT NULL AND order_status IS NOT NULL
      AND discount_pct_applied >= 0 AND promised_ship_date >= order_date
      AND EXISTS (SELECT 1 FROM core_customers c WHERE c.customer_id = o.customer_id)
      AND EXISTS (SELECT 1 FROM core_contracts k WHERE k.contract_id = o.contract_id AND k.customer_id = o.customer_id)
),
core_order_items AS (
    SELECT order_item_id, order_id, product_id, quantity_ordered, unit_price_at_order, line_total
    FROM stg_order_items i
    WHERE source_row_number = 1 AND order_item_id IS NOT NULL AND order_id IS NOT NULL
      AND product_id IS NOT NULL AND quantity_ordered IS NOT NULL AND unit_price_at_order IS NOT NULL
      AND line_total IS NOT NULL AND quantity_ordered > 0 AND unit_price_at_order >= 0 AND line_total >= 0
      AND EXISTS (SELECT 1 FROM core_orders o WHERE o.order_id = i.order_id)
      AND EXISTS (SELECT 1 FROM core_products p WHERE p.product_id = i.product_id)
),
core_shipments AS (
    SELECT shipment_id, order_id, fulfillment_center, ship_date, quantity_shipped, status
    FROM stg_shipments s
    WHERE source_row_number = 1 AND shipment_id IS NOT NULL AND order_id IS NOT NULL
      AND fulfillment_center IS NOT NULL AND ship_date IS NOT NULL AND quantity_shipped IS NOT NULL
      AND status IS NOT NULL AND quantity_shipped > 0
      AND EXISTS (SELECT 1 FROM core_orders o WHERE o.order_id = s.order_id)
),
core_invoices AS (
    SELECT invoice_id, order_id, invoice_date, invoice_amount, expected_amount, due_date, status
    FROM stg_invoices i
    WHERE exact_row_number = 1 AND invoice_id IS NOT NULL AND order_id IS NOT NULL
      AND invoice_date IS NOT NULL AND invoice_amount IS NOT NULL AND expected_amount IS NOT NULL
      AND due_date IS NOT NULL AND status IS NOT NULL
      AND invoice_amount >= 0 AND expected_amount >= 0 AND due_date >= invoice_date
      AND EXISTS (SELECT 1 FROM core_orders o WHERE o.order_id = i.order_id)
),
core_payments AS (
    SELECT payment_id, invoice_id, payment_date, payment_amount, status
    FROM stg_payments p
    WHERE source_row_number = 1 AND payment_id IS NOT NULL AND invoice_id IS NOT NULL
      AND payment_date IS NOT NULL AND payment_amount IS NOT NULL AND status IS NOT NULL
      AND payment_amount >= 0
      AND EXISTS (SELECT 1 FROM core_invoices i WHERE i.invoice_id = p.invoice_id)
),
line_sums AS (
    SELECT order_id, COUNT(*) AS line_count, SUM(quantity_ordered) AS ordered_quantity,
           SUM(line_total) AS order_value
    FROM core_order_items GROUP BY order_id
),
pay_sums AS (
    SELECT invoice_id, SUM(payment_amount) AS total_paid, MAX(payment_date) AS latest_payment_date,
           COUNT(*) AS payment_count
    FROM core_payments GROUP BY invoice_id
),
ov AS (
    SELECT o.order_id, o.customer_id, o.contract_id, o.order_date, o.discount_pct_applied,
           k.max_discount_pct, k.sla_fulfillment_days, o.promised_ship_date,
           COALESCE(l.line_count, 0) AS line_count,
           CAST(COALESCE(l.order_value, 0) AS DECIMAL(18,2)) AS order_value
    FROM core_orders o JOIN core_contracts k ON k.contract_id = o.contract_id
    LEFT JOIN line_sums l ON l.order_id = o.order_id
),
sv AS (
    SELECT s.shipment_id, s.order_id, o.customer_id, s.fulfillment_center, s.ship_date, s.quantity_shipped,
           l.ordered_quantity, l.order_value
    FROM core_shipments s JOIN core_orders o ON o.order_id = s.order_id
    JOIN line_sums l ON l.order_id = s.order_id
),
ips AS (
    SELECT i.invoice_id, i.order_id, i.invoice_date, i.due_date, i.invoice_amount, i.expected_amount,
           COALESCE(p.total_paid, 0) AS total_paid, p.latest_payment_date,
           COALESCE(p.payment_count, 0) AS payment_count, o.customer_id
    FROM core_invoices i LEFT JOIN pay_sums p ON p.invoice_id = i.invoice_id
    JOIN core_orders o ON o.order_id = i.order_id
),
d_discount AS (
    SELECT 'Unauthorized discount' AS exception_type, 'core.orders' AS source_table, order_id AS source_record_id,
           customer_id, order_date AS detected_date, 'High' AS severity,
           ROUND(order_value * (discount_pct_applied - max_discount_pct) * 0.01, 2) AS exposure
    FROM ov WHERE discount_pct_applied > max_discount_pct
),
d_price AS (
    SELECT 'Price mismatch' AS exception_type, 'core.invoices' AS source_table, invoice_id AS source_record_id,
           customer_id, invoice_date AS detected_date, 'Critical' AS severity, invoice_amount - expected_amount AS exposure
    FROM ips WHERE invoice_amount > expected_amount
),
d_late AS (
    SELECT 'Late fulfillment' AS exception_type, 'core.shipments' AS source_table, s.shipment_id AS source_record_id,
           o.customer_id, s.ship_date AS detected_date, 'High' AS severity,
           CAST(s.ship_date - o.promised_ship_date AS INTEGER) AS days_late, 0.00 AS exposure
    FROM core_shipments s JOIN core_orders o ON o.order_id = s.order_id
    WHERE s.ship_date > o.promised_ship_date
),
d_partial_ship AS (
    SELECT 'Partial shipment' AS exception_type, 'core.shipments' AS source_table, shipment_id AS source_record_id,
           customer_id, ship_date AS detected_date, 'Medium' AS severity,
           CASE WHEN ordered_quantity = 0 THEN 0
                ELSE CAST((2 * CAST(order_value * 100 AS HUGEINT) * CAST((ordered_quantity - quantity_shipped) * 100 AS HUGEINT)
                           + CAST(ordered_quantity * 100 AS HUGEINT))
                          // (2 * CAST(ordered_quantity * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS exposure
    FROM sv WHERE quantity_shipped < ordered_quantity
),
d_under AS (
    SELECT 'Underbilling' AS exception_type, 'core.invoices' AS source_table, invoice_id AS source_record_id,
           customer_id, invoice_date AS detected_date, 'Critical' AS severity, expected_amount - invoice_amount AS exposure
    FROM ips WHERE invoice_amount < expected_amount
),
d_missing AS (
    SELECT 'Missing invoice' AS exception_type, 'core.orders' AS source_table, o.order_id AS source_record_id,
           o.customer_id, sd.ship_date + INTERVAL 7 DAY AS detected_date, 'Critical' AS severity,
           COALESCE(l.order_value, 0) AS exposure
    FROM core_orders o
    JOIN (SELECT DISTINCT order_id, ship_date FROM core_shipments WHERE ship_date <= DATE '2026-08-24') sd
      ON sd.order_id = o.order_id
    LEFT JOIN line_sums l ON l.order_id = o.order_id
    WHERE NOT EXISTS (SELECT 1 FROM core_invoices i WHERE i.order_id = o.order_id)
),
d_dup_invoice AS (
    SELECT 'Duplicate invoice' AS exception_type, 'core.orders' AS source_table, i.order_id AS source_record_id,
           o.customer_id, MAX(i.invoice_date) AS detected_date, 'High' AS severity, COUNT(*) AS invoice_count,
           GREATEST(SUM(i.invoice_amount) - MAX(i.expected_amount), 0) AS exposure
    FROM core_invoices i JOIN core_orders o ON o.order_id = i.order_id
    GROUP BY i.order_id, o.customer_id HAVING COUNT(*) > 1
),
d_partial_pay AS (
    SELECT 'Partial payment' AS exception_type, 'core.invoices' AS source_table, invoice_id AS source_record_id,
           customer_id, latest_payment_date AS detected_date, 'Medium' AS severity, total_paid,
           invoice_amount - total_paid AS exposure
    FROM ips
    WHERE total_paid > 0 AND total_paid < invoice_amount
      AND COALESCE(latest_payment_date, invoice_date) <= due_date
),
d_overdue AS (
    SELECT 'Overdue payment' AS exception_type, 'core.invoices' AS source_table, invoice_id AS source_record_id,
           customer_id, COALESCE(latest_payment_date, due_date) AS detected_date, 'High' AS severity,
           CASE WHEN total_paid < invoice_amount THEN invoice_amount - total_paid ELSE invoice_amount END AS gross,
           CASE WHEN total_paid < invoice_amount THEN invoice_amount - total_paid ELSE 0 END AS recoverable
    FROM ips WHERE COALESCE(latest_payment_date, DATE '2026-09-12') > due_date
),
d_dup_pay AS (
    SELECT 'Duplicate payment' AS exception_type, 'core.invoices' AS source_table, invoice_id AS source_record_id,
           customer_id, latest_payment_date AS detected_date, 'High' AS severity, payment_count,
           GREATEST(total_paid - invoice_amount, 0) AS exposure
    FROM ips WHERE payment_count > 1
),
det_base AS (
    SELECT exception_type, source_table, source_record_id, customer_id, detected_date, severity, exposure AS gross, exposure AS recoverable FROM d_discount
    UNION ALL SELECT exception_type, source_table, source_record_id, customer_id, detected_date, severity, exposure, exposure FROM d_price
    UNION ALL SELECT exception_type, source_table, source_record_id, customer_id, detected_date, severity, exposure, exposure FROM d_late
    UNION ALL SELECT exception_type, source_table, source_record_id, customer_id, detected_date, severity, exposure, exposure FROM d_partial_ship
    UNION ALL SELECT exception_type, source_table, source_record_id, customer_id, detected_date, severity, exposure, exposure FROM d_under
    UNION ALL SELECT exception_type, source_table, source_record_id, customer_id, CAST(detected_date AS DATE), severity, exposure, exposure FROM d_missing
    UNION ALL SELECT exception_type, source_table, source_record_id, customer_id, detected_date, severity, exposure, exposure FROM d_dup_invoice
    UNION ALL SELECT exception_type, source_table, source_record_id, customer_id, detected_date, severity, exposure, exposure FROM d_partial_pay
    UNION ALL SELECT exception_type, source_table, source_record_id, customer_id, detected_date, severity, gross, recoverable FROM d_overdue
    UNION ALL SELECT exception_type, source_table, source_record_id, customer_id, detected_date, severity, exposure, exposure FROM d_dup_pay
),
dets AS (
    SELECT md5(exception_type || '~' || source_table || '~' || source_record_id || '~' || strftime(detected_date, '%Y-%m-%d')) AS detection_key,
           exception_type, source_table, source_record_id, customer_id, detected_date, severity,
           CAST(1 AS DECIMAL(5,2)) AS confidence,
           CAST(gross AS DECIMAL(16,2)) AS gross_exposure,
           CAST(recoverable AS DECIMAL(16,2)) AS estimated_recoverable,
           CAST(COUNT(*) OVER (PARTITION BY customer_id, exception_type ORDER BY detected_date
                               RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) AS INTEGER) AS recurrence_count_30d
    FROM det_base
),
catalogue AS (
    SELECT * FROM (VALUES
        (1, 'Unauthorized discount', 'unauthorized_discount', 'discount_pct_applied', 'customer_segment', 65, 30,
         'Ask the account owner for the discount approval and bill the excess back.'),
        (2, 'Price mismatch', 'price_mismatch', 'invoice_amount', 'customer_segment', 75, 20,
         'Issue a credit note for the overbilled amount and fix the invoice price.'),
        (3, 'Late fulfillment', 'late_fulfillment', 'ship_date', 'fulfillment_center', 0, 0,
         'Review the fulfilment center backlog and confirm any SLA penalty.'),
        (4, 'Partial shipment', 'partial_shipment', 'quantity_shipped', 'fulfillment_center', 45, 40,
         'Ship the missing units or bill only what was delivered.'),
        (5, 'Underbilling', 'underbilling', 'invoice_amount', 'customer_segment', 70, 25,
         'Raise a supplementary invoice for the shortfall.'),
        (6, 'Missing invoice', 'missing_invoice', 'invoice_id', 'customer_segment', 85, 15,
         'Create and send the invoice for the shipped order.'),
        (7, 'Duplicate invoice', 'duplicate_invoice', 'invoice_count', 'customer_segment', 85, 15,
         'Void the extra invoice and refund or credit any amount collected twice.'),
        (8, 'Partial payment', 'partial_payment', 'payment_amount', 'payment_terms', 50, 40,
         'Send a balance reminder before the due date.'),
        (9, 'Overdue payment', 'overdue_payment', 'due_date', 'payment_terms', 45, 45,
         'Start collections on the overdue balance.'),
        (10, 'Duplicate payment', 'duplicate_payment', 'payment_count', 'customer_segment', 90, 10,
         'Refund the overpayment or apply it to an open invoice.')
    ) AS t(type_order, exception_type, truth_label, evidence_field, factor_dimension, base_pct, spread_pct, recommended_action)
),
cases AS (
    SELECT d.*, c.recommended_action,
           CAST(LEAST(50, ROUND(d.estimated_recoverable * 0.005, 2)) AS DECIMAL(6,2)) AS financial_points,
           CAST(CASE d.severity WHEN 'Critical' THEN 25 WHEN 'High' THEN 20 WHEN 'Medium' THEN 12 WHEN 'Low' THEN 5 ELSE 0 END AS DECIMAL(6,2)) AS severity_points,
           CAST(LEAST(15, GREATEST((d.recurrence_count_30d - 1) * 3, 0)) AS DECIMAL(6,2)) AS recurrence_points,
           CAST(ROUND(d.confidence * 10, 2) AS DECIMAL(6,2)) AS confidence_points,
           CAST(0 AS DECIMAL(16,2)) AS actual_recovered, 'Open' AS status,
           TIMESTAMP '2026-09-01 00:00:00' AS opened_at, CAST(NULL AS TIMESTAMP) AS resolved_at
    FROM dets d LEFT JOIN catalogue c ON c.exception_type = d.exception_type
),
scored AS (
    SELECT *, CAST(financial_points + severity_points + recurrence_points + confidence_points AS DECIMAL(6,2)) AS priority_score
    FROM cases
),
banded AS (
    SELECT *, CASE WHEN priority_score >= 75 THEN 'P1 - Immediate' WHEN priority_score >= 50 THEN 'P2 - High'
                   ELSE 'P3 - Routine' END AS priority_band
    FROM scored
),
hashed AS (
    SELECT b.*, c.base_pct, c.spread_pct,
           ('0x' || substr(md5(b.detection_key), 1, 8))::BIGINT AS h1,
           ('0x' || substr(md5(b.detection_key || '-time'), 1, 8))::BIGINT AS h2
    FROM banded b LEFT JOIN catalogue c ON c.exception_type = b.exception_type
),
simulated AS (
    SELECT *,
           CASE WHEN h1 / 4294967296.0 < 0.68 THEN 'Resolved' WHEN h1 / 4294967296.0 < 0.78 THEN 'Dismissed'
                WHEN h1 / 4294967296.0 < 0.90 THEN 'Investigating' ELSE 'Open' END AS sim_status
    FROM hashed
),
outcomes AS (
    SELECT detection_key, exception_type, sim_status AS status,
           CAST(CASE WHEN sim_status = 'Resolved' AND base_pct IS NOT NULL THEN
                CAST((2 * CAST(estimated_recoverable * 100 AS HUGEINT) * (CAST(base_pct AS HUGEINT) * 4294967296 + CAST(h2 AS HUGEINT) * spread_pct)
                      + CAST(100 AS HUGEINT) * 4294967296) // (CAST(200 AS HUGEINT) * 4294967296) AS DECIMAL(38,0)) / 100
                ELSE 0 END AS DECIMAL(16,2)) AS actual_recovered,
           CASE WHEN sim_status IN ('Resolved', 'Dismissed')
                THEN CAST(GREATEST(1, ROUND(2 + (h2 / 4294967296.0) * 28)) AS INTEGER) END AS resolution_days
    FROM simulated
),
sim_cases AS (
    SELECT b.detection_key, b.exception_type, b.source_table, b.source_record_id, b.customer_id, b.detected_date,
           b.severity, b.confidence, b.gross_exposure, b.estimated_recoverable, b.recurrence_count_30d,
           b.financial_points, b.severity_points, b.recurrence_points, b.confidence_points, b.priority_score,
           b.priority_band, b.recommended_action, o.status, o.actual_recovered, b.opened_at,
           CASE WHEN o.resolution_days IS NOT NULL THEN b.opened_at + o.resolution_days * INTERVAL 1 DAY END AS resolved_at
    FROM banded b JOIN outcomes o ON o.detection_key = b.detection_key
),
upd AS (
    SELECT u.update_id, u.exception_type, u.source_record_id, TRIM(u.status) AS status,
           NULLIF(TRIM(u.action_taken), '') AS action_taken, NULLIF(TRIM(u.resolution_reason), '') AS resolution_reason,
           u.actual_recovered, u.updated_at
    FROM case_updates u WHERE TRIM(u.status) IN ('Open', 'Investigating', 'Resolved', 'Dismissed')
),
winners AS (
    SELECT * FROM (
        SELECT c.detection_key, u.*, ROW_NUMBER() OVER (PARTITION BY c.detection_key ORDER BY u.updated_at DESC, u.update_id DESC) AS rn
        FROM upd u JOIN banded c ON c.exception_type = u.exception_type AND c.source_record_id = u.source_record_id
    ) WHERE rn = 1
),
current_cases AS (
    SELECT s.detection_key, s.exception_type, s.source_table, s.source_record_id, s.customer_id, s.detected_date,
           s.severity, s.gross_exposure, s.estimated_recoverable, s.recurrence_count_30d, s.priority_score,
           s.priority_band, s.recommended_action, s.opened_at,
           CASE WHEN w.detection_key IS NULL THEN s.status ELSE w.status END AS status,
           CASE WHEN w.detection_key IS NULL THEN s.actual_recovered
                ELSE CAST(LEAST(GREATEST(COALESCE(w.actual_recovered, 0), 0), s.estimated_recoverable) AS DECIMAL(16,2)) END AS actual_recovered,
           CASE WHEN w.detection_key IS NULL THEN s.resolved_at
                WHEN w.status IN ('Resolved', 'Dismissed') THEN w.updated_at END AS resolved_at
    FROM sim_cases s LEFT JOIN winners w ON w.detection_key = s.detection_key
),
order_dims AS (
    SELECT o.order_id, cu.segment, 'Net ' || CAST(k.payment_terms_days AS VARCHAR) AS terms
    FROM core_orders o LEFT JOIN core_customers cu ON cu.customer_id = o.customer_id
    LEFT JOIN core_contracts k ON k.contract_id = o.contract_id
),
factors AS (
    SELECT * FROM (
        SELECT c.detection_key, c.exception_type, 'fulfillment_center' AS factor_dimension, s.fulfillment_center AS factor_value
        FROM banded c JOIN core_shipments s ON s.shipment_id = c.source_record_id
        WHERE c.exception_type IN ('Late fulfillment', 'Partial shipment')
        UNION ALL
        SELECT c.detection_key, c.exception_type, 'customer_segment', d.segment
        FROM banded c JOIN order_dims d ON d.order_id = c.source_record_id
        WHERE c.exception_type IN ('Unauthorized discount', 'Missing invoice', 'Duplicate invoice')
        UNION ALL
        SELECT c.detection_key, c.exception_type,
               CASE WHEN c.exception_type IN ('Overdue payment', 'Partial payment') THEN 'payment_terms' ELSE 'customer_segment' END,
               CASE WHEN c.exception_type IN ('Overdue payment', 'Partial payment') THEN d.terms ELSE d.segment END
        FROM banded c JOIN core_invoices i ON i.invoice_id = c.source_record_id
        JOIN order_dims d ON d.order_id = i.order_id
        WHERE c.exception_type IN ('Price mismatch', 'Underbilling', 'Duplicate payment', 'Overdue payment', 'Partial payment')
    ) WHERE factor_value IS NOT NULL
),
factor_sum AS (
    SELECT f.exception_type, f.factor_dimension, f.factor_value, COUNT(DISTINCT f.detection_key) AS cases,
           CAST(SUM(c.estimated_recoverable) AS DECIMAL(18,2)) AS estimated_recoverable
    FROM factors f JOIN banded c ON c.detection_key = f.detection_key
    GROUP BY 1, 2, 3
),
factor_summary AS (
    SELECT s.*, t.total_cases, t.total_recoverable,
           CASE WHEN t.total_cases = 0 THEN NULL ELSE ROUND(100.0 * s.cases / t.total_cases, 2) END AS case_share_pct,
           CASE WHEN t.total_recoverable = 0 THEN NULL
                ELSE ROUND(CAST(100 * s.estimated_recoverable AS DOUBLE) / CAST(t.total_recoverable AS DOUBLE), 2) END AS exposure_share_pct
    FROM factor_sum s JOIN (
        SELECT exception_type, SUM(cases) AS total_cases, CAST(SUM(estimated_recoverable) AS DECIMAL(18,2)) AS total_recoverable
        FROM factor_sum GROUP BY 1) t ON t.exception_type = s.exception_type
)
