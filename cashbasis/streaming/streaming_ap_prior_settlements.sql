-- Payable prior settlements per eligible year (first cash-basis year 3) that has any.
WITH years AS (
    SELECT year_id, start_date, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
)
SELECT y.year_id,
       CAST(SUM(CASE WHEN a.source_doctype = 'K' THEN a.target_paid
                     WHEN a.source_doctype = 'C' AND s.id > 0 THEN a.target_paid ELSE 0 END) AS DECIMAL(28, 2)) AS ap_prior
FROM (SELECT DISTINCT * FROM ap_applications) a
JOIN years y ON a.postdate BETWEEN y.start_date AND y.end_date
JOIN ap_items t ON t.id = a.target_id
LEFT JOIN ap_items s ON s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
WHERE NOT a.reversed AND t.distdate < y.start_date
GROUP BY y.year_id
