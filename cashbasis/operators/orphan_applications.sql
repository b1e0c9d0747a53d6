-- Applications (one per id) whose target document is missing.
SELECT DISTINCT 'AR' AS side, a.id, a.target_id, a.target_paid, a.reversed
FROM ar_applications a WHERE NOT EXISTS (SELECT 1 FROM ar_items i WHERE i.id = a.target_id)
UNION ALL
SELECT DISTINCT 'AP', a.id, a.target_id, a.target_paid, a.reversed
FROM ap_applications a WHERE NOT EXISTS (SELECT 1 FROM ap_items i WHERE i.id = a.target_id)
