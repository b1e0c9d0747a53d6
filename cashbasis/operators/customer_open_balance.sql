-- Per eligible year (first cash-basis year 3) and customer: open receivables
-- dated in the year, their count and signed unpaid total.
WITH years AS (
    SELECT year_id, start_date, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
)
SELECT y.year_id, i.cust_id, count(*) AS items,
       CAST(SUM(CASE WHEN i.doctype IN ('I', 'D') THEN i.amount - i.paid
                     WHEN i.doctype = 'C' THEN -(i.amount - i.paid)
                     ELSE 0 END) AS DECIMAL(28, 2)) AS ar_open
FROM ar_items i JOIN years y ON i.distdate BETWEEN y.start_date AND y.end_date
WHERE i.is_open
GROUP BY y.year_id, i.cust_id
