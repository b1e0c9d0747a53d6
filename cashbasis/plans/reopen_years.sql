-- Fiscal years after reopening the closed years 4 and 5.
SELECT year_id, start_date, end_date, CASE WHEN year_id IN (4, 5) AND closed THEN false ELSE closed END AS closed
FROM fiscal_years
