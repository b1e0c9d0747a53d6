-- Per eligible year (first cash-basis year 3): next number, how many journals
-- already use it, and whether another eligible year ends in the same calendar year.
WITH years AS (
    SELECT year_id, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
p AS (SELECT year_id, end_date, 'CSHACC-' || CAST(year(end_date) AS VARCHAR) AS prefix FROM years),
c AS (
    SELECT p.year_id, p.prefix, max(l.docnumber) AS greatest
    FROM p LEFT JOIN ledger l ON starts_with(upper(l.docnumber), p.prefix)
    GROUP BY p.year_id, p.prefix
),
n AS (
    SELECT year_id, prefix || '-' || right('000' || CAST(coalesce(TRY_CAST(regexp_extract(greatest, '-([0-9]+)$', 1) AS BIGINT), 0) + 1 AS VARCHAR), 3) AS next_docnumber
    FROM c
)
SELECT n.year_id, n.next_docnumber,
       (SELECT count(DISTINCT l.sequence) FROM ledger l WHERE l.docnumber = n.next_docnumber) AS uses,
       (SELECT count(DISTINCT l.sequence) FROM ledger l WHERE l.docnumber = n.next_docnumber) > 0 AS taken,
       EXISTS (SELECT 1 FROM p a JOIN p b ON year(a.end_date) = year(b.end_date) AND a.year_id <> b.year_id
               WHERE a.year_id = n.year_id) AS shares_prefix
FROM n
