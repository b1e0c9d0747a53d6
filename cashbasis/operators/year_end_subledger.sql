-- Both subledgers at each eligible year's end (first cash-basis year 3): documents whose balance is not 0.
WITH years AS (
    SELECT year_id, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
items AS (
    SELECT 'AR' AS side, id, cust_id AS party_id, doctype, docnumber, docdate, distdate, amount FROM ar_items
    UNION ALL
    SELECT 'AP', id, vend_id, doctype, docnumber, docdate, distdate, amount FROM ap_items
),
apps AS (
    SELECT DISTINCT 'AR' AS side, id, source_doctype, source_id, target_id, target_paid, distdate AS day
    FROM ar_applications WHERE NOT reversed
    UNION ALL
    SELECT DISTINCT 'AP', id, source_doctype, source_id, target_id, target_paid, postdate
    FROM ap_applications WHERE NOT reversed
),
used AS (
    SELECT side, target_id AS item, 'target' AS role, day, target_paid FROM apps
    UNION ALL
    SELECT side, source_id, source_doctype, day, target_paid FROM apps WHERE source_doctype IN ('C', 'R')
),
snapshots AS (
    SELECT i.*, y.year_id, coalesce(sum(u.target_paid), 0) AS paid
    FROM items i
    JOIN years y ON i.distdate <= y.end_date
    LEFT JOIN used u ON u.side = i.side AND u.item = i.id AND u.day <= y.end_date
        AND u.role = CASE WHEN i.doctype IN ('C', 'R') THEN i.doctype ELSE 'target' END
    GROUP BY ALL
)
SELECT side, year_id, id, party_id, doctype, docnumber, docdate, distdate, amount,
       CAST(paid AS DECIMAL(28, 2)) AS paid, CAST(amount - paid AS DECIMAL(28, 2)) AS balance
FROM snapshots
WHERE amount <> paid
