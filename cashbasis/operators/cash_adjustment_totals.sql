-- The four cash-basis adjustment totals per eligible fiscal year (first
-- cash-basis year 3), written directly from the rules as a check of the
-- DataFrame plan.  Views: fiscal_years, ar_items, ap_items, ar_applications,
-- ap_applications.
WITH years AS (
    SELECT y.year_id, y.start_date, y.end_date
    FROM fiscal_years y
    WHERE y.start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
ar_apps AS (SELECT DISTINCT * FROM ar_applications),
ap_apps AS (SELECT DISTINCT * FROM ap_applications),
ar_open AS (
    SELECT y.year_id,
           SUM(CASE WHEN i.doctype IN ('I', 'D') THEN i.amount - i.paid
                    WHEN i.doctype = 'C' THEN -(i.amount - i.paid)
                    ELSE 0 END) AS ar_open
    FROM ar_items i JOIN years y ON i.distdate BETWEEN y.start_date AND y.end_date
    WHERE i.is_open
    GROUP BY y.year_id
),
ap_open AS (
    SELECT y.year_id,
           SUM(CASE WHEN i.doctype IN ('V', 'D') THEN i.amount - i.paid
                    WHEN i.doctype = 'C' THEN -(i.amount - i.paid)
                    ELSE 0 END) AS ap_open
    FROM ap_items i JOIN years y ON i.distdate BETWEEN y.start_date AND y.end_date
    WHERE i.is_open
    GROUP BY y.year_id
),
ar_prior AS (
    SELECT y.year_id,
           SUM(CASE WHEN a.source_doctype IN ('K', 'R') THEN a.target_paid
                    WHEN a.source_doctype = 'C' AND s.id > 0 THEN a.target_paid
                    ELSE 0 END) AS ar_prior
    FROM ar_apps a
    JOIN years y ON a.distdate BETWEEN y.start_date AND y.end_date
    JOIN ar_items t ON t.id = a.target_id
    LEFT JOIN ar_items s ON s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
    WHERE NOT a.reversed AND t.distdate < y.start_date
    GROUP BY y.year_id
),
ap_prior AS (
    SELECT y.year_id,
           SUM(CASE WHEN a.source_doctype = 'K' THEN a.target_paid
                    WHEN a.source_doctype = 'C' AND s.id > 0 THEN a.target_paid
                    ELSE 0 END) AS ap_prior
    FROM ap_apps a
    JOIN years y ON a.postdate BETWEEN y.start_date AND y.end_date
    JOIN ap_items t ON t.id = a.target_id
    LEFT JOIN ap_items s ON s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
    WHERE NOT a.reversed AND t.distdate < y.start_date
    GROUP BY y.year_id
)
SELECT y.year_id, y.start_date, y.end_date,
       CAST(o.ar_open AS DECIMAL(28, 2)) AS ar_open,
       CAST(p.ar_prior AS DECIMAL(28, 2)) AS ar_prior,
       CAST(q.ap_open AS DECIMAL(28, 2)) AS ap_open,
       CAST(r.ap_prior AS DECIMAL(28, 2)) AS ap_prior
FROM years y
LEFT JOIN ar_open o USING (year_id)
LEFT JOIN ar_prior p USING (year_id)
LEFT JOIN ap_open q USING (year_id)
LEFT JOIN ap_prior r USING (year_id)
ORDER BY y.year_id
