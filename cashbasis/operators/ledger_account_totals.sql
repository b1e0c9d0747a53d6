-- Ledger lines and net amount per fiscal year and account.
SELECT y.year_id, l.account_id, count(*) AS lines, CAST(SUM(l.amount) AS DECIMAL(28, 2)) AS net
FROM ledger l JOIN fiscal_years y ON l.distdate BETWEEN y.start_date AND y.end_date
GROUP BY y.year_id, l.account_id
