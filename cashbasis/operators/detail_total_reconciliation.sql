-- Per eligible year and adjustment: total, detail sum, row counts and agreement.
WITH years AS (
    SELECT year_id, start_date, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
ar_open AS (
    SELECT y.year_id, 'ar_open' AS adjustment, i.id, i.doctype, i.docnumber, i.docdate,
           CAST(CASE WHEN i.doctype IN ('I', 'D') THEN i.amount - i.paid
                     WHEN i.doctype = 'C' THEN -(i.amount - i.paid) ELSE 0 END AS DECIMAL(19, 2)) AS counted
    FROM ar_items i JOIN years y ON i.distdate BETWEEN y.start_date AND y.end_date WHERE i.is_open
),
ap_open AS (
    SELECT y.year_id, 'ap_open' AS adjustment, i.id, i.doctype, i.docnumber, i.docdate,
           CAST(CASE WHEN i.doctype IN ('V', 'D') THEN i.amount - i.paid
                     WHEN i.doctype = 'C' THEN -(i.amount - i.paid) ELSE 0 END AS DECIMAL(19, 2)) AS counted
    FROM ap_items i JOIN years y ON i.distdate BETWEEN y.start_date AND y.end_date WHERE i.is_open
),
open_lines AS (
    SELECT year_id, adjustment, id, counted,
           CASE WHEN doctype IN ('I', 'D', 'C') AND adjustment = 'ar_open' AND counted <> 0
                  OR doctype IN ('V', 'D', 'C') AND adjustment = 'ap_open' AND counted <> 0
                THEN doctype || '-' || docnumber || ' / ' || CAST(docdate AS VARCHAR) || ' / '
                     || format('{:,.2f}', counted) || chr(10)
                ELSE '' END AS line
    FROM (SELECT * FROM ar_open UNION ALL SELECT * FROM ap_open)
),
ar_q AS (
    SELECT y.year_id, 'ar_prior' AS adjustment, a.id, a.source_doctype, a.source_docnumber, a.target_doctype,
           a.target_docnumber, a.target_paid, a.postdate, t.docdate AS target_docdate, s.id AS s_id,
           s.docdate AS s_docdate,
           CASE WHEN a.source_doctype IN ('K', 'R') THEN a.target_paid
                WHEN a.source_doctype = 'C' AND s.id > 0 THEN a.target_paid ELSE 0 END AS counted
    FROM (SELECT DISTINCT * FROM ar_applications) a
    JOIN years y ON a.distdate BETWEEN y.start_date AND y.end_date
    JOIN ar_items t ON t.id = a.target_id
    LEFT JOIN ar_items s ON s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
    WHERE NOT a.reversed AND t.distdate < y.start_date
),
ap_q AS (
    SELECT y.year_id, 'ap_prior' AS adjustment, a.id, a.source_doctype, a.source_docnumber, a.target_doctype,
           a.target_docnumber, a.target_paid, a.postdate, t.docdate AS target_docdate, s.id AS s_id,
           s.docdate AS s_docdate,
           CASE WHEN a.source_doctype = 'K' THEN a.target_paid
                WHEN a.source_doctype = 'C' AND s.id > 0 THEN a.target_paid ELSE 0 END AS counted
    FROM (SELECT DISTINCT * FROM ap_applications) a
    JOIN years y ON a.postdate BETWEEN y.start_date AND y.end_date
    JOIN ap_items t ON t.id = a.target_id
    LEFT JOIN ap_items s ON s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
    WHERE NOT a.reversed AND t.distdate < y.start_date
),
prior_lines AS (
    SELECT year_id, adjustment, id, CAST(counted AS DECIMAL(19, 2)) AS counted,
           CASE WHEN target_paid <> 0 AND (source_doctype IN ('K', 'R') OR (source_doctype = 'C' AND s_id > 0))
                THEN source_doctype || '-' || source_docnumber || ' / '
                     || CAST(CASE WHEN source_doctype IN ('K', 'R') THEN coalesce(s_docdate, postdate) ELSE s_docdate END AS VARCHAR)
                     || ' / ' || format('{:,.2f}', target_paid) || ' applied to ' || target_doctype || '-'
                     || target_docnumber || ' / ' || CAST(target_docdate AS VARCHAR) || ' on ' || CAST(postdate AS VARCHAR)
                     || chr(10)
                ELSE '' END AS line
    FROM (SELECT * FROM ar_q UNION ALL SELECT * FROM ap_q)
),
detail AS (SELECT * FROM open_lines UNION ALL SELECT * FROM prior_lines),
grid AS (
    SELECT year_id, 'ar_open' AS adjustment FROM years UNION ALL SELECT year_id, 'ar_prior' FROM years
    UNION ALL SELECT year_id, 'ap_open' FROM years UNION ALL SELECT year_id, 'ap_prior' FROM years
),
sums AS (
    SELECT year_id, adjustment, CAST(SUM(counted) AS DECIMAL(28, 2)) AS detail_sum, count(*) AS rows,
           count(CASE WHEN line <> '' THEN 1 END) AS shown, count(CASE WHEN line IS NULL THEN 1 END) AS dropped
    FROM detail GROUP BY year_id, adjustment
),
totals AS (
    SELECT y.year_id, 'ar_open' AS adjustment,
           (SELECT SUM(CASE WHEN i.doctype IN ('I', 'D') THEN i.amount - i.paid
                            WHEN i.doctype = 'C' THEN i.paid - i.amount ELSE 0 END)
            FROM ar_items i WHERE i.is_open AND i.distdate BETWEEN y.start_date AND y.end_date) AS total
    FROM years y
    UNION ALL
    SELECT y.year_id, 'ap_open',
           (SELECT SUM(CASE WHEN i.doctype IN ('V', 'D') THEN i.amount - i.paid
                            WHEN i.doctype = 'C' THEN i.paid - i.amount ELSE 0 END)
            FROM ap_items i WHERE i.is_open AND i.distdate BETWEEN y.start_date AND y.end_date)
    FROM years y
    UNION ALL
    SELECT y.year_id, 'ar_prior', p.t FROM years y LEFT JOIN (SELECT year_id, SUM(counted) AS t FROM ar_q GROUP BY year_id) p
        ON p.year_id = y.year_id
    UNION ALL
    SELECT y.year_id, 'ap_prior', p.t FROM years y LEFT JOIN (SELECT year_id, SUM(counted) AS t FROM ap_q GROUP BY year_id) p
        ON p.year_id = y.year_id
)
SELECT g.year_id, g.adjustment, CAST(t.total AS DECIMAL(28, 2)) AS total, s.detail_sum,
       coalesce(s.rows, 0) AS rows, coalesce(s.shown, 0) AS shown, coalesce(s.dropped, 0) AS dropped,
       CAST(t.total AS DECIMAL(28, 2)) IS NOT DISTINCT FROM s.detail_sum AS matches
FROM grid g
LEFT JOIN sums s ON s.year_id = g.year_id AND s.adjustment = g.adjustment
LEFT JOIN totals t ON t.year_id = g.year_id AND t.adjustment = g.adjustment
