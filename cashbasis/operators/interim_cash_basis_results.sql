-- Per side, eligible year (first cash-basis year 3) and period end: the year's cash-basis result so far and in the period.
-- Each period is worked out by itself, as a fiscal year from the year's start to the period's end.
WITH spans AS (
    SELECT DISTINCT y.year_id, y.start_date, p.end_date AS period_end
    FROM fiscal_years y JOIN periods p ON p.year_id = y.year_id AND p.end_date BETWEEN y.start_date AND y.end_date
    WHERE y.start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
),
items AS (
    SELECT 'AR' AS side, id, distdate, amount, doctype,
           CASE WHEN doctype IN ('I', 'D') THEN 1 WHEN doctype = 'C' THEN -1 ELSE 0 END AS sign
    FROM ar_items
    UNION ALL
    SELECT 'AP', id, distdate, amount, doctype,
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
    SELECT s.year_id, s.period_end, i.* FROM items i JOIN spans s ON i.distdate BETWEEN s.start_date AND s.period_end
),
booked AS (
    SELECT side, year_id, period_end, sum(sign * amount) AS booked FROM own GROUP BY ALL
),
uses AS (
    SELECT side, day, target_id AS item, false AS memo, target_paid FROM apps
    UNION ALL
    SELECT side, day, source_id, true, target_paid FROM apps WHERE source_doctype = 'C'
),
used AS (
    SELECT o.side, o.year_id, o.period_end, sum(o.sign * u.target_paid) AS used
    FROM own o
    JOIN uses u ON u.side = o.side AND u.item = o.id AND u.memo = (o.doctype IS NOT DISTINCT FROM 'C') AND u.day <= o.period_end
    GROUP BY ALL
),
settled AS (
    SELECT a.side, p.year_id, p.period_end,
           sum(CASE WHEN a.cash OR (a.source_doctype = 'C' AND s.id > 0) THEN a.target_paid ELSE 0 END) AS settled
    FROM apps a
    JOIN spans p ON a.day BETWEEN p.start_date AND p.period_end
    JOIN items t ON t.side = a.side AND t.id = a.target_id AND t.distdate < p.start_date
    LEFT JOIN items s ON s.side = a.side AND s.id = a.source_id AND s.distdate BETWEEN p.start_date AND p.period_end
    GROUP BY ALL
),
results AS (
    SELECT g.side, p.year_id, p.period_end, coalesce(b.booked, 0) AS booked,
           coalesce(b.booked, 0) - coalesce(u.used, 0) AS unpaid, coalesce(s.settled, 0) AS settled
    FROM spans p
    CROSS JOIN (VALUES ('AR'), ('AP')) g(side)
    LEFT JOIN booked b ON b.side = g.side AND b.year_id = p.year_id AND b.period_end = p.period_end
    LEFT JOIN used u ON u.side = g.side AND u.year_id = p.year_id AND u.period_end = p.period_end
    LEFT JOIN settled s ON s.side = g.side AND s.year_id = p.year_id AND s.period_end = p.period_end
)
SELECT side, year_id, period_end, booked, unpaid, settled, booked - unpaid + settled AS to_date,
       booked - unpaid + settled
       - coalesce(lag(booked - unpaid + settled) OVER (PARTITION BY side, year_id ORDER BY period_end), 0) AS in_period
FROM results
