, m AS (
    SELECT customer_id, region, segment,
           array_to_string(list_filter(string_split(regexp_replace(replace(lower(customer_name), 'ß', 'ss'), '[^\p{L}\p{M}\p{Nd} ]', '', 'g'), ' '),
                                       lambda w: w <> '' AND w NOT IN ('inc', 'incorporated', 'llc', 'ltd', 'co', 'corp', 'gmbh', 'sa')), ' ') AS norm_name
    FROM stg_customers WHERE source_row_number = 1 AND customer_name IS NOT NULL
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.norm_name
FROM m a JOIN m b ON a.norm_name = b.norm_name AND a.region = b.region AND a.segment = b.segment
WHERE a.customer_id < b.customer_id
