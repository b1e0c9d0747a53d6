-- Rows, distinct keys and exact money total of each book table.
SELECT 'fiscal_years' AS table_name, count(*) AS rows, count(DISTINCT year_id) AS keys, CAST(NULL AS DECIMAL(38, 2)) AS amount_total FROM fiscal_years
UNION ALL SELECT 'periods', count(*), count(DISTINCT period_id), NULL FROM periods
UNION ALL SELECT 'ar_items', count(*), count(DISTINCT id), CAST(SUM(amount) AS DECIMAL(38, 2)) FROM ar_items
UNION ALL SELECT 'ap_items', count(*), count(DISTINCT id), CAST(SUM(amount) AS DECIMAL(38, 2)) FROM ap_items
UNION ALL SELECT 'ar_applications', count(*), count(DISTINCT id), CAST(SUM(target_paid) AS DECIMAL(38, 2)) FROM ar_applications
UNION ALL SELECT 'ap_applications', count(*), count(DISTINCT id), CAST(SUM(target_paid) AS DECIMAL(38, 2)) FROM ap_applications
UNION ALL SELECT 'cash_receipts', count(*), count(DISTINCT receipt_id), CAST(SUM(amount) AS DECIMAL(38, 2)) FROM cash_receipts
UNION ALL SELECT 'ledger', count(*), count(DISTINCT sequence), CAST(SUM(amount) AS DECIMAL(38, 2)) FROM ledger
