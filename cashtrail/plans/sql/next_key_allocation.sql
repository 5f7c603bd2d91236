, existing AS (
    SELECT regexp_extract(invoice_id, '^INV([0-9]+)$', 1) AS s FROM raw_invoices
    WHERE regexp_full_match(invoice_id, 'INV[0-9]+')
), top AS (SELECT MAX(CAST(s AS DECIMAL(38,0))) AS m, MAX(LENGTH(s)) AS w FROM existing),
resolved AS (
    SELECT update_id, ROW_NUMBER() OVER (ORDER BY update_id) AS pos FROM case_updates WHERE TRIM(status) = 'Resolved'
)
SELECT r.update_id,
       'INV' || CASE WHEN LENGTH(CAST(CAST(t.m + r.pos AS DECIMAL(38,0)) AS VARCHAR)) >= t.w
                     THEN CAST(CAST(t.m + r.pos AS DECIMAL(38,0)) AS VARCHAR)
                     ELSE lpad(CAST(CAST(t.m + r.pos AS DECIMAL(38,0)) AS VARCHAR), CAST(t.w AS INTEGER), '0') END AS new_invoice_id
FROM resolved r, top t
