-- The next adjustment number per eligible year (first cash-basis year 3).
WITH years AS (
    SELECT year_id, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
p AS (SELECT year_id, 'CSHACC-' || CAST(year(end_date) AS VARCHAR) AS prefix FROM years),
c AS (
    SELECT p.year_id, p.prefix, max(l.docnumber) AS greatest
    FROM p LEFT JOIN ledger l ON starts_with(upper(l.docnumber), p.prefix)
    GROUP BY p.year_id, p.prefix
)
SELECT year_id, prefix,
       prefix || '-' || right('000' || CAST(coalesce(TRY_CAST(regexp_extract(greatest, '-([0-9]+)$', 1) AS BIGINT), 0) + 1 AS VARCHAR), 3)
           AS next_docnumber
FROM c
