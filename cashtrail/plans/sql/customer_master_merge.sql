, keyed AS (
    SELECT customer_id, region, segment,
           array_to_string(list_filter(string_split(regexp_replace(replace(lower(customer_name), 'ß', 'ss'), '[^\p{L}\p{M}\p{Nd} ]', '', 'g'), ' '),
               lambda x: x NOT IN ('', 'inc', 'incorporated', 'llc', 'ltd', 'co', 'corp', 'gmbh', 'sa')), ' ') AS norm_name
    FROM stg_customers WHERE source_row_number = 1 AND customer_name IS NOT NULL
),
company AS (
    SELECT c.customer_id, COALESCE(MIN(c.customer_id) OVER (PARTITION BY k.norm_name, k.region, k.segment), c.customer_id) AS company_id
    FROM core_customers c JOIN keyed k USING (customer_id)
),
moved AS (SELECT m.company_id, d.exception_type, d.detected_date FROM dets d JOIN company m USING (customer_id)),
recurring AS (SELECT company_id, COUNT(*) OVER (PARTITION BY company_id, exception_type ORDER BY detected_date
                                                RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) AS n FROM moved)
SELECT h.customer_id, h.customer_name, h.region, h.segment,
       (SELECT MIN(c.signup_date) FROM core_customers c JOIN company m USING (customer_id) WHERE m.company_id = h.customer_id) AS signup_date,
       (SELECT COUNT(*) FROM company m WHERE m.company_id = h.customer_id) AS merged_records,
       (SELECT COUNT(*) FROM core_contracts c JOIN company m USING (customer_id) WHERE m.company_id = h.customer_id) AS contracts,
       (SELECT COUNT(*) FROM core_orders c JOIN company m USING (customer_id) WHERE m.company_id = h.customer_id) AS orders,
       (SELECT COUNT(*) FROM moved m WHERE m.company_id = h.customer_id) AS detections,
       COALESCE((SELECT MAX(n) FROM recurring r WHERE r.company_id = h.customer_id), 0)::INT AS peak_recurrence_30d
FROM core_customers h WHERE h.customer_id IN (SELECT company_id FROM company)
