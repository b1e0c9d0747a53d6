-- One status line per fiscal year (first cash-basis year 3).
WITH eligible AS (
    SELECT year_id, start_date, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
p AS (SELECT year_id, 'CSHACC-' || CAST(year(end_date) AS VARCHAR) AS prefix FROM eligible),
latest AS (
    SELECT p.year_id, p.prefix || '-' || max(right(l.docnumber, 3)) AS latest_docnumber
    FROM p LEFT JOIN ledger l ON starts_with(l.docnumber, p.prefix)
    GROUP BY p.year_id, p.prefix
),
active AS (
    SELECT latest.year_id, max(l.sequence) AS active_sequence
    FROM latest JOIN ledger l ON l.docnumber = latest.latest_docnumber
    GROUP BY latest.year_id
    HAVING count(DISTINCT l.sequence) = 1
),
nxt AS (
    SELECT p.year_id,
           p.prefix || '-' || right('000' || CAST(coalesce(TRY_CAST(regexp_extract(max(l.docnumber), '-([0-9]+)$', 1) AS BIGINT), 0) + 1 AS VARCHAR), 3)
               AS next_docnumber
    FROM p LEFT JOIN ledger l ON starts_with(upper(l.docnumber), p.prefix)
    GROUP BY p.year_id, p.prefix
)
SELECT f.year_id, e.year_id IS NOT NULL AS eligible, f.closed, latest.latest_docnumber, active.active_sequence,
       nxt.next_docnumber
FROM fiscal_years f
LEFT JOIN eligible e ON e.year_id = f.year_id
LEFT JOIN latest ON latest.year_id = f.year_id
LEFT JOIN active ON active.year_id = f.year_id
LEFT JOIN nxt ON nxt.year_id = f.year_id
