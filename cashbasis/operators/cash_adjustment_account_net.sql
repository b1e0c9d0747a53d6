-- Net of all cash-basis adjustments and reversals per fiscal year and account.
SELECT y.year_id, l.account_id, count(DISTINCT l.sequence) AS journals,
       CAST(SUM(l.amount) AS DECIMAL(28, 2)) AS net
FROM ledger l JOIN fiscal_years y ON l.distdate BETWEEN y.start_date AND y.end_date
WHERE starts_with(l.docnumber, 'CSHACC-')
GROUP BY y.year_id, l.account_id
