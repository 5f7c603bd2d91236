, ok AS (
    SELECT * FROM raw_payments
    WHERE payment_id IS NOT NULL AND regexp_full_match(payment_amount, '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND payment_date <> '0000-00-00'
      AND TRY_CAST(payment_date AS DATE) IS NOT NULL AND TRY_CAST(payment_amount AS DECIMAL(16,2)) IS NOT NULL
), firsts AS (
    SELECT payment_id, invoice_id, CAST(payment_date AS DATE) AS payment_date,
           CAST(payment_amount AS DECIMAL(16,2)) AS payment_amount
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY payment_id ORDER BY invoice_id NULLS LAST, payment_date NULLS LAST,
                                       payment_amount NULLS LAST, status NULLS LAST) AS rn FROM ok) WHERE rn = 1
), ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY invoice_id ORDER BY payment_date, payment_id) AS k,
           COUNT(*) OVER (PARTITION BY invoice_id) AS payment_count,
           SUM(payment_amount) OVER (PARTITION BY invoice_id) AS total_paid
    FROM firsts
)
SELECT invoice_id, payment_count, CAST(total_paid AS DECIMAL(26,2)) AS total_paid, payment_id AS second_payment_id
FROM ordered WHERE k = 2
