-- The newest adjustment number per eligible year as a reversal sees it.
WITH years AS (
    SELECT year_id, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
p AS (SELECT year_id, 'CSHACC-' || CAST(year(end_date) AS VARCHAR) AS prefix FROM years)
SELECT p.year_id, p.prefix || '-' || max(right(l.docnumber, 3)) AS latest_docnumber
FROM p LEFT JOIN ledger l ON starts_with(l.docnumber, p.prefix)
GROUP BY p.year_id, p.prefix
