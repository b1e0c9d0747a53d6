-- Open credit memos noted 'Unapplied from <fundstype>-<docnumber>' that match
-- a live receipt of the same customer, date and amount.
SELECT i.id, r.receipt_id
FROM ar_items i
JOIN cash_receipts r
  ON r.cust_id = i.cust_id AND r.distdate = i.distdate AND r.amount = i.amount
 AND i.notes = 'Unapplied from ' || r.fundstype || '-' || r.docnumber
WHERE i.is_open AND i.doctype = 'C' AND NOT r.is_void
