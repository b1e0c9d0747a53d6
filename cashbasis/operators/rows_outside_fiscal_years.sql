-- Subledger rows whose placing date lies in no fiscal year, per table.
WITH outside AS (
    SELECT 'ar_items' AS table_name, id, distdate AS d FROM ar_items
    UNION ALL SELECT 'ap_items', id, distdate FROM ap_items
    UNION ALL SELECT 'ar_applications', id, distdate FROM ar_applications
    UNION ALL SELECT 'ap_applications', id, postdate FROM ap_applications
)
SELECT table_name,
       CASE WHEN table_name LIKE '%applications' THEN count(DISTINCT id) ELSE count(*) END AS rows,
       min(d) AS first_date, max(d) AS last_date
FROM outside o
WHERE NOT EXISTS (SELECT 1 FROM fiscal_years y WHERE o.d BETWEEN y.start_date AND y.end_date)
GROUP BY table_name
