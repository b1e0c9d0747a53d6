-- The open fiscal year containing 2024-06-15.
SELECT (SELECT year_id FROM fiscal_years
        WHERE closed = false AND DATE '2024-06-15' BETWEEN start_date AND end_date) AS year_id
