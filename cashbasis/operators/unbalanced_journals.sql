-- Ledger journals whose lines do not sum to zero.
SELECT sequence, count(*) AS lines, CAST(SUM(amount) AS DECIMAL(28, 2)) AS imbalance
FROM ledger GROUP BY sequence HAVING SUM(amount) <> 0
