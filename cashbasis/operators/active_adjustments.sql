-- Per eligible year, the one journal carrying the newest adjustment number.
WITH years AS (
    SELECT year_id, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
p AS (SELECT year_id, 'CSHACC-' || CAST(year(end_date) AS VARCHAR) AS prefix FROM years),
latest AS (
    SELECT p.year_id, p.prefix || '-' || max(right(l.docnumber, 3)) AS docnumber
    FROM p JOIN ledger l ON starts_with(l.docnumber, p.prefix)
    GROUP BY p.year_id, p.prefix
)
SELECT latest.year_id, latest.docnumber, max(l.sequence) AS sequence
FROM latest JOIN ledger l ON l.docnumber = latest.docnumber
GROUP BY latest.year_id, latest.docnumber
HAVING count(DISTINCT l.sequence) = 1
