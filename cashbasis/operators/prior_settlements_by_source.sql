-- Qualifying prior-year settlements per side, eligible year (first
-- cash-basis year 3) and source type: how many, applied and counted.
WITH years AS (
    SELECT year_id, start_date, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
ar AS (
    SELECT 'AR' AS side, y.year_id, a.source_doctype, a.target_paid,
           CASE WHEN a.source_doctype IN ('K', 'R') THEN a.target_paid
                WHEN a.source_doctype = 'C' AND s.id > 0 THEN a.target_paid ELSE 0 END AS counted
    FROM (SELECT DISTINCT * FROM ar_applications) a
    JOIN years y ON a.distdate BETWEEN y.start_date AND y.end_date
    JOIN ar_items t ON t.id = a.target_id
    LEFT JOIN ar_items s ON s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
    WHERE NOT a.reversed AND t.distdate < y.start_date
),
ap AS (
    SELECT 'AP' AS side, y.year_id, a.source_doctype, a.target_paid,
           CASE WHEN a.source_doctype = 'K' THEN a.target_paid
                WHEN a.source_doctype = 'C' AND s.id > 0 THEN a.target_paid ELSE 0 END AS counted
    FROM (SELECT DISTINCT * FROM ap_applications) a
    JOIN years y ON a.postdate BETWEEN y.start_date AND y.end_date
    JOIN ap_items t ON t.id = a.target_id
    LEFT JOIN ap_items s ON s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
    WHERE NOT a.reversed AND t.distdate < y.start_date
)
SELECT side, year_id, source_doctype, count(*) AS applications,
       CAST(SUM(target_paid) AS DECIMAL(28, 2)) AS applied,
       CAST(SUM(counted) AS DECIMAL(28, 2)) AS counted
FROM (SELECT * FROM ar UNION ALL SELECT * FROM ap)
GROUP BY side, year_id, source_doctype
