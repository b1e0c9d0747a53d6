-- Fiscal years starting on or after the start of year 3.
SELECT year_id, start_date, end_date, closed FROM fiscal_years
WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3)
