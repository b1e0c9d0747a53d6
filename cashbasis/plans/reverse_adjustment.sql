-- The negated copy of the active adjustment of years 3, 4 and 5, dated at year end.
WITH years AS (
    SELECT year_id, start_date, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3) AND year_id IN (3, 4, 5)
),
p AS (SELECT year_id, 'CSHACC-' || CAST(year(end_date) AS VARCHAR) AS prefix FROM years),
latest AS (
    SELECT p.year_id, p.prefix || '-' || max(right(l.docnumber, 3)) AS docnumber
    FROM p JOIN ledger l ON starts_with(l.docnumber, p.prefix)
    GROUP BY p.year_id, p.prefix
),
active AS (
    SELECT latest.year_id, max(l.sequence) AS sequence
    FROM latest JOIN ledger l ON l.docnumber = latest.docnumber
    GROUP BY latest.year_id
    HAVING count(DISTINCT l.sequence) = 1
),
ranked AS (
    SELECT a.year_id, a.sequence AS old_sequence, y.end_date,
           (SELECT max(sequence) FROM ledger) + row_number() OVER (ORDER BY y.start_date, a.year_id) AS new_sequence
    FROM active a JOIN years y ON y.year_id = a.year_id
)
SELECT r.year_id, r.new_sequence AS sequence, l.docnumber, l.line_no, l.source, l.doctype, l.account_id,
       CAST(-l.amount AS DECIMAL(18, 2)) AS amount, r.end_date AS distdate,
       'Reversing Cash Accounting Entries: ' || l.docnumber AS notes
FROM ranked r JOIN ledger l ON l.sequence = r.old_sequence
