-- Application ids delivered more than once, and whether all copies agree.
WITH ar AS (
    SELECT id, count(*) AS copies FROM ar_applications GROUP BY id HAVING count(*) > 1
), ar_v AS (
    SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM ar_applications) GROUP BY id
), ap AS (
    SELECT id, count(*) AS copies FROM ap_applications GROUP BY id HAVING count(*) > 1
), ap_v AS (
    SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM ap_applications) GROUP BY id
)
SELECT 'AR' AS side, ar.id, ar.copies, ar_v.variants = 1 AS identical FROM ar JOIN ar_v USING (id)
UNION ALL
SELECT 'AP', ap.id, ap.copies, ap_v.variants = 1 FROM ap JOIN ap_v USING (id)
