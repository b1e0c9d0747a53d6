-- Credit memos noted as unapplied cash that the close guard does not match, with why.
WITH noted AS (
    SELECT id, cust_id, is_open, notes,
           regexp_replace(substr(regexp_replace(notes, '^\s+|\s+$', '', 'g'), 16), '^\s+|\s+$', '', 'g') AS reference
    FROM ar_items
    WHERE doctype = 'C' AND starts_with(lower(regexp_replace(notes, '^\s+|\s+$', '', 'g')), 'unapplied from ')
),
hits AS (
    SELECT DISTINCT i.id FROM ar_items i JOIN cash_receipts r
      ON r.cust_id = i.cust_id AND r.distdate = i.distdate AND r.amount = i.amount
     AND i.notes = 'Unapplied from ' || r.fundstype || '-' || r.docnumber
    WHERE i.is_open AND i.doctype = 'C' AND NOT r.is_void
),
counted AS (
    SELECT n.id, n.cust_id, n.is_open, n.notes, n.reference,
           count(r.receipt_id) AS receipts,
           count(CASE WHEN r.is_void = false THEN 1 END) AS live
    FROM noted n LEFT JOIN cash_receipts r ON r.cust_id = n.cust_id AND r.fundstype || '-' || r.docnumber = n.reference
    WHERE n.id NOT IN (SELECT id FROM hits)
    GROUP BY n.id, n.cust_id, n.is_open, n.notes, n.reference
)
SELECT id, cust_id, reference, receipts,
       CASE WHEN is_open IS NOT TRUE THEN 'not_open'
            WHEN notes <> 'Unapplied from ' || reference THEN 'note_text'
            WHEN receipts = 0 THEN 'no_receipt'
            WHEN live = 0 THEN 'void_receipt'
            ELSE 'amount_or_date' END AS reason
FROM counted
