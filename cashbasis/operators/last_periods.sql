-- Each fiscal year's period with the latest end date, ties to the highest id.
SELECT year_id, period_id, end_date, closed FROM (
    SELECT *, row_number() OVER (PARTITION BY year_id ORDER BY end_date DESC, period_id DESC) AS r FROM periods
) WHERE r = 1
