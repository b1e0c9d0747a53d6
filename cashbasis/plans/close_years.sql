-- Fiscal years after closing the open years 6-10.
SELECT year_id, start_date, end_date, CASE WHEN year_id IN (6, 7, 8, 9, 10) THEN true ELSE closed END AS closed
FROM fiscal_years
