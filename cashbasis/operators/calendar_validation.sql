-- Findings about the fiscal calendar: overlaps, gaps, shared number prefixes
-- and period problems.
WITH y AS (SELECT year_id, start_date, end_date FROM fiscal_years),
ordered AS (
    SELECT *, max(end_date) OVER (ORDER BY start_date, year_id ROWS UNBOUNDED PRECEDING) AS reach,
           lead(year_id) OVER (ORDER BY start_date, year_id) AS next_id,
           lead(start_date) OVER (ORDER BY start_date, year_id) AS next_start
    FROM y
),
last AS (SELECT year_id, max(end_date) AS last_end FROM periods GROUP BY year_id)
SELECT 'overlap' AS kind, a.year_id, b.year_id AS other_id
FROM y a JOIN y b ON a.year_id <> b.year_id AND a.start_date BETWEEN b.start_date AND b.end_date
WHERE a.start_date > b.start_date OR (a.start_date = b.start_date AND a.year_id > b.year_id)
UNION ALL
SELECT 'gap', year_id, next_id FROM ordered WHERE next_id IS NOT NULL AND reach + 1 < next_start
UNION ALL
SELECT 'shared_prefix', a.year_id, b.year_id
FROM y a JOIN y b ON a.year_id <> b.year_id AND year(a.end_date) = year(b.end_date)
WHERE a.start_date > b.start_date OR (a.start_date = b.start_date AND a.year_id > b.year_id)
UNION ALL
SELECT 'no_periods', y.year_id, CAST(NULL AS BIGINT) FROM y WHERE NOT EXISTS (SELECT 1 FROM periods p WHERE p.year_id = y.year_id)
UNION ALL
SELECT 'period_outside', p.year_id, p.period_id
FROM periods p LEFT JOIN y ON y.year_id = p.year_id
WHERE y.year_id IS NULL OR NOT (p.end_date BETWEEN y.start_date AND y.end_date)
UNION ALL
SELECT 'tied_last_period', p.year_id, CAST(NULL AS BIGINT)
FROM periods p JOIN last ON last.year_id = p.year_id AND p.end_date = last.last_end
GROUP BY p.year_id HAVING count(*) > 1
