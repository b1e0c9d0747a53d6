-- Per eligible year (first cash-basis year 3) and adjustment, the header and
-- the audit lines in id order (NULL lines skipped).
WITH years AS (
    SELECT year_id, start_date, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
ar_open AS (
    SELECT y.year_id, 'ar_open' AS adjustment, i.id,
           CASE WHEN i.doctype IN ('I', 'D', 'C')
                 AND (CASE WHEN i.doctype = 'C' THEN -(i.amount - i.paid) ELSE i.amount - i.paid END) <> 0
                THEN i.doctype || '-' || i.docnumber || ' / ' || CAST(i.docdate AS VARCHAR) || ' / '
                     || format('{:,.2f}', CASE WHEN i.doctype = 'C' THEN -(i.amount - i.paid) ELSE i.amount - i.paid END) || chr(10)
                ELSE '' END AS line
    FROM ar_items i JOIN years y ON i.distdate BETWEEN y.start_date AND y.end_date WHERE i.is_open
),
ap_open AS (
    SELECT y.year_id, 'ap_open' AS adjustment, i.id,
           CASE WHEN i.doctype IN ('V', 'D', 'C')
                 AND (CASE WHEN i.doctype = 'C' THEN -(i.amount - i.paid) ELSE i.amount - i.paid END) <> 0
                THEN i.doctype || '-' || i.docnumber || ' / ' || CAST(i.docdate AS VARCHAR) || ' / '
                     || format('{:,.2f}', CASE WHEN i.doctype = 'C' THEN -(i.amount - i.paid) ELSE i.amount - i.paid END) || chr(10)
                ELSE '' END AS line
    FROM ap_items i JOIN years y ON i.distdate BETWEEN y.start_date AND y.end_date WHERE i.is_open
),
ar_q AS (
    SELECT y.year_id, a.*, t.docdate AS target_docdate, s.id AS s_id, s.docdate AS s_docdate
    FROM (SELECT DISTINCT * FROM ar_applications) a
    JOIN years y ON a.distdate BETWEEN y.start_date AND y.end_date
    JOIN ar_items t ON t.id = a.target_id
    LEFT JOIN ar_items s ON s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
    WHERE NOT a.reversed AND t.distdate < y.start_date
),
ap_q AS (
    SELECT y.year_id, a.*, t.docdate AS target_docdate, s.id AS s_id, s.docdate AS s_docdate
    FROM (SELECT DISTINCT * FROM ap_applications) a
    JOIN years y ON a.postdate BETWEEN y.start_date AND y.end_date
    JOIN ap_items t ON t.id = a.target_id
    LEFT JOIN ap_items s ON s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
    WHERE NOT a.reversed AND t.distdate < y.start_date
),
prior AS (
    SELECT year_id, 'ar_prior' AS adjustment, id, source_doctype, source_docnumber, target_doctype,
           target_docnumber, target_paid, postdate, target_docdate, s_id, s_docdate FROM ar_q
    UNION ALL
    SELECT year_id, 'ap_prior', id, source_doctype, source_docnumber, target_doctype,
           target_docnumber, target_paid, postdate, target_docdate, s_id, s_docdate FROM ap_q
),
prior_lines AS (
    SELECT year_id, adjustment, id,
           CASE WHEN target_paid <> 0 AND (source_doctype IN ('K', 'R') OR (source_doctype = 'C' AND s_id > 0))
                THEN source_doctype || '-' || source_docnumber || ' / '
                     || CAST(CASE WHEN source_doctype IN ('K', 'R') THEN coalesce(s_docdate, postdate) ELSE s_docdate END AS VARCHAR)
                     || ' / ' || format('{:,.2f}', target_paid) || ' applied to ' || target_doctype || '-' || target_docnumber
                     || ' / ' || CAST(target_docdate AS VARCHAR) || ' on ' || CAST(postdate AS VARCHAR) || chr(10)
                ELSE '' END AS line
    FROM prior
),
all_lines AS (
    SELECT * FROM ar_open UNION ALL SELECT * FROM ap_open UNION ALL SELECT * FROM prior_lines
)
SELECT year_id, adjustment,
       chr(10) || chr(10) || 'Document Details:' || chr(10) || repeat('-', 45) || chr(10)
       || string_agg(line, '' ORDER BY id) AS notes
FROM all_lines
GROUP BY year_id, adjustment
