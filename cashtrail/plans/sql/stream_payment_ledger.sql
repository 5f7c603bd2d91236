, ok AS (
    SELECT * FROM raw_payments
    WHERE payment_id IS NOT NULL AND regexp_full_match(payment_amount, '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND payment_date <> '0000-00-00'
      AND TRY_CAST(payment_date AS DATE) IS NOT NULL AND TRY_CAST(payment_amount AS DECIMAL(16,2)) IS NOT NULL
), firsts AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY payment_id ORDER BY invoice_id NULLS LAST, payment_date NULLS LAST,
                                                payment_amount NULLS LAST, status NULLS LAST) AS rn FROM ok) WHERE rn = 1
)
SELECT invoice_id, CAST(SUM(CAST(payment_amount AS DECIMAL(16,2))) AS DECIMAL(26,2)) AS total_paid, COUNT(*) AS payment_count,
       MAX(CAST(payment_date AS DATE)) AS latest_payment_date
FROM firsts GROUP BY 1
