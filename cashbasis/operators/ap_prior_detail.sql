-- One audit row and text line per application behind each eligible year's
-- payable prior settlements (first cash-basis year 3); deposits are listed
-- although they count nothing.
WITH years AS (
    SELECT year_id, start_date, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
q AS (
    SELECT y.year_id, a.id, a.source_doctype, a.source_docnumber, a.target_doctype, a.target_docnumber,
           a.target_paid, a.postdate, t.docdate AS target_docdate, s.id AS s_id, s.docdate AS s_docdate
    FROM (SELECT DISTINCT * FROM ap_applications) a
    JOIN years y ON a.postdate BETWEEN y.start_date AND y.end_date
    JOIN ap_items t ON t.id = a.target_id
    LEFT JOIN ap_items s ON s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
    WHERE NOT a.reversed AND t.distdate < y.start_date
)
SELECT year_id, id,
       CAST(CASE WHEN source_doctype = 'K' THEN target_paid
                 WHEN source_doctype = 'C' AND s_id > 0 THEN target_paid ELSE 0 END AS DECIMAL(18, 2)) AS counted,
       CASE WHEN target_paid <> 0 AND (source_doctype IN ('K', 'R') OR (source_doctype = 'C' AND s_id > 0))
            THEN source_doctype || '-' || source_docnumber || ' / '
                 || CAST(CASE WHEN source_doctype IN ('K', 'R') THEN coalesce(s_docdate, postdate) ELSE s_docdate END AS VARCHAR)
                 || ' / ' || format('{:,.2f}', target_paid) || ' applied to ' || target_doctype || '-' || target_docnumber
                 || ' / ' || CAST(target_docdate AS VARCHAR) || ' on ' || CAST(postdate AS VARCHAR) || chr(10)
            ELSE '' END AS line
FROM q
