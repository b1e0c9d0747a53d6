-- One audit row and text line per open payable behind each eligible year's
-- open balance (first cash-basis year 3).
WITH years AS (
    SELECT year_id, start_date, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
rows AS (
    SELECT y.year_id, i.id, i.doctype, i.docnumber, i.docdate,
           CAST(CASE WHEN i.doctype IN ('V', 'D') THEN i.amount - i.paid
                     WHEN i.doctype = 'C' THEN -(i.amount - i.paid) ELSE 0 END AS DECIMAL(19, 2)) AS counted
    FROM ap_items i JOIN years y ON i.distdate BETWEEN y.start_date AND y.end_date
    WHERE i.is_open
)
SELECT year_id, id, counted,
       CASE WHEN doctype IN ('V', 'D', 'C') AND counted <> 0
            THEN doctype || '-' || docnumber || ' / ' || CAST(docdate AS VARCHAR) || ' / '
                 || format('{:,.2f}', counted) || chr(10)
            ELSE '' END AS line
FROM rows
