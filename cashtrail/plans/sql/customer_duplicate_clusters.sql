, m AS (
    SELECT customer_id, region, segment,
           array_to_string(list_filter(string_split(regexp_replace(replace(lower(customer_name), 'ß', 'ss'), '[^\p{L}\p{M}\p{Nd} ]', '', 'g'), ' '),
                                       lambda w: w <> '' AND w NOT IN ('inc', 'incorporated', 'llc', 'ltd', 'co', 'corp', 'gmbh', 'sa')), ' ') AS norm_name
    FROM stg_customers WHERE source_row_number = 1 AND customer_name IS NOT NULL
      AND region IS NOT NULL AND segment IS NOT NULL
), g AS (
    SELECT norm_name, region, segment, MIN(customer_id) AS cluster_id, COUNT(DISTINCT customer_id) AS cluster_size
    FROM m GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT customer_id) >= 2
)
SELECT m.customer_id, g.cluster_id, g.cluster_size
FROM m JOIN g ON g.norm_name = m.norm_name AND g.region = m.region AND g.segment = m.segment
