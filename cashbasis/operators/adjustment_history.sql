-- One row per ledger journal numbered like a cash-basis adjustment.
SELECT sequence, min(docnumber) AS docnumber, count(*) AS lines, min(distdate) AS distdate,
       CAST(SUM(amount) AS DECIMAL(28, 2)) AS net,
       coalesce(bool_or(starts_with(notes, 'Reversing Cash Accounting Entries: ')), false) AS is_reversal
FROM ledger
WHERE starts_with(upper(docnumber), 'CSHACC-')
GROUP BY sequence
