-- Per side and eligible year (first cash-basis year 3): converted result against the cash applied.
WITH years AS (
    SELECT year_id, start_date, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
items AS (
    SELECT 'AR' AS side, id, distdate, amount, paid, is_open, doctype,
           CASE WHEN doctype IN ('I', 'D') THEN 1 WHEN doctype = 'C' THEN -1 ELSE 0 END AS sign
    FROM ar_items
    UNION ALL
    SELECT 'AP', id, distdate, amount, paid, is_open, doctype,
           CASE WHEN doctype IN ('V', 'D') THEN 1 WHEN doctype = 'C' THEN -1 ELSE 0 END
    FROM ap_items
),
apps AS (
    SELECT DISTINCT 'AR' AS side, id, source_doctype, source_id, target_id, target_paid, distdate AS day,
           source_doctype IN ('K', 'R') AS cash
    FROM ar_applications WHERE NOT reversed
    UNION ALL
    SELECT DISTINCT 'AP', id, source_doctype, source_id, target_id, target_paid, postdate, source_doctype = 'K'
    FROM ap_applications WHERE NOT reversed
),
own AS (
    SELECT y.year_id, y.end_date, i.* FROM items i JOIN years y ON i.distdate BETWEEN y.start_date AND y.end_date
),
booked AS (
    SELECT side, year_id, sum(sign * amount) AS booked, sum(CASE WHEN is_open THEN sign * (amount - paid) END) AS open_now
    FROM own GROUP BY side, year_id
),
used_at_end AS (
    SELECT o.side, o.year_id, sum(o.sign * a.target_paid) AS used
    FROM own o
    JOIN apps a ON a.side = o.side AND a.day <= o.end_date
        AND CASE WHEN o.doctype = 'C' THEN a.source_doctype = 'C' AND a.source_id = o.id ELSE a.target_id = o.id END
    GROUP BY o.side, o.year_id
),
cash AS (
    SELECT a.side, y.year_id, sum(a.target_paid) AS cash
    FROM apps a JOIN years y ON a.day BETWEEN y.start_date AND y.end_date
    WHERE a.cash GROUP BY a.side, y.year_id
),
settled AS (
    SELECT a.side, y.year_id,
           sum(CASE WHEN a.cash OR (a.source_doctype = 'C' AND s.id > 0) THEN a.target_paid ELSE 0 END) AS settled
    FROM apps a
    JOIN years y ON a.day BETWEEN y.start_date AND y.end_date
    JOIN items t ON t.side = a.side AND t.id = a.target_id AND t.distdate < y.start_date
    LEFT JOIN items s ON s.side = a.side AND s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
    GROUP BY a.side, y.year_id
),
parts AS (
    SELECT g.side, y.year_id, coalesce(b.booked, 0) AS booked, coalesce(b.open_now, 0) AS open_now,
           coalesce(u.used, 0) AS used, coalesce(c.cash, 0) AS cash, coalesce(s.settled, 0) AS settled
    FROM years y
    CROSS JOIN (VALUES ('AR'), ('AP')) g(side)
    LEFT JOIN booked b ON b.side = g.side AND b.year_id = y.year_id
    LEFT JOIN used_at_end u ON u.side = g.side AND u.year_id = y.year_id
    LEFT JOIN cash c ON c.side = g.side AND c.year_id = y.year_id
    LEFT JOIN settled s ON s.side = g.side AND s.year_id = y.year_id
)
SELECT side, year_id, CAST(booked AS DECIMAL(28, 2)) AS booked,
       CAST(booked - open_now + settled AS DECIMAL(28, 2)) AS cash_basis, CAST(cash AS DECIMAL(28, 2)) AS cash,
       CAST(booked - open_now + settled - cash AS DECIMAL(28, 2)) AS difference,
       CAST(booked - used - open_now AS DECIMAL(28, 2)) AS late_close
FROM parts
