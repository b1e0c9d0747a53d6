-- Payables unpaid at each eligible year's end (first cash-basis year 3),
-- rebuilt from the applications posted by then.
WITH years AS (
    SELECT year_id, start_date, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
apps AS (SELECT DISTINCT * FROM ap_applications WHERE NOT reversed),
items AS (
    SELECT y.year_id, y.end_date, i.id, i.doctype, i.amount
    FROM ap_items i JOIN years y ON i.distdate BETWEEN y.start_date AND y.end_date
    WHERE i.doctype IN ('V', 'D', 'C')
),
applied AS (
    SELECT it.year_id, it.id, SUM(a.target_paid) AS paid
    FROM items it JOIN apps a
      ON a.postdate <= it.end_date
     AND ((it.doctype IN ('V', 'D') AND a.target_id = it.id)
          OR (it.doctype = 'C' AND a.source_doctype = 'C' AND a.source_id = it.id))
    GROUP BY it.year_id, it.id
),
bal AS (
    SELECT it.year_id, it.doctype, it.amount - coalesce(p.paid, 0) AS balance
    FROM items it LEFT JOIN applied p ON p.year_id = it.year_id AND p.id = it.id
)
SELECT y.year_id, count(CASE WHEN b.balance <> 0 THEN 1 END) AS items,
       CAST(SUM(CASE WHEN b.doctype = 'C' THEN -b.balance ELSE b.balance END) AS DECIMAL(28, 2)) AS ap_open_at_end
FROM years y LEFT JOIN bal b ON b.year_id = y.year_id
GROUP BY y.year_id
