-- One new ledger sequence per close year (6-10) with journal lines.
WITH years AS (
    SELECT year_id, start_date, end_date FROM fiscal_years
    WHERE start_date >= (SELECT start_date FROM fiscal_years WHERE year_id = 3) AND year_id IN (6, 7, 8, 9, 10)
),
ar_open AS (
    SELECT y.year_id, 'ar_open' AS adjustment, i.id, i.doctype, i.docnumber, i.docdate,
           CAST(CASE WHEN i.doctype IN ('I', 'D') THEN i.amount - i.paid
                     WHEN i.doctype = 'C' THEN -(i.amount - i.paid) ELSE 0 END AS DECIMAL(19, 2)) AS counted
    FROM ar_items i JOIN years y ON i.distdate BETWEEN y.start_date AND y.end_date WHERE i.is_open
),
ap_open AS (
    SELECT y.year_id, 'ap_open' AS adjustment, i.id, i.doctype, i.docnumber, i.docdate,
           CAST(CASE WHEN i.doctype IN ('V', 'D') THEN i.amount - i.paid
                     WHEN i.doctype = 'C' THEN -(i.amount - i.paid) ELSE 0 END AS DECIMAL(19, 2)) AS counted
    FROM ap_items i JOIN years y ON i.distdate BETWEEN y.start_date AND y.end_date WHERE i.is_open
),
open_lines AS (
    SELECT year_id, adjustment, id, counted,
           CASE WHEN doctype IN ('I', 'D', 'C') AND adjustment = 'ar_open' AND counted <> 0
                  OR doctype IN ('V', 'D', 'C') AND adjustment = 'ap_open' AND counted <> 0
                THEN doctype || '-' || docnumber || ' / ' || CAST(docdate AS VARCHAR) || ' / '
                     || format('{:,.2f}', counted) || chr(10)
                ELSE '' END AS line
    FROM (SELECT * FROM ar_open UNION ALL SELECT * FROM ap_open)
),
ar_q AS (
    SELECT y.year_id, 'ar_prior' AS adjustment, a.id, a.source_doctype, a.source_docnumber, a.target_doctype,
           a.target_docnumber, a.target_paid, a.postdate, t.docdate AS target_docdate, s.id AS s_id,
           s.docdate AS s_docdate,
           CASE WHEN a.source_doctype IN ('K', 'R') THEN a.target_paid
                WHEN a.source_doctype = 'C' AND s.id > 0 THEN a.target_paid ELSE 0 END AS counted
    FROM (SELECT DISTINCT * FROM ar_applications) a
    JOIN years y ON a.distdate BETWEEN y.start_date AND y.end_date
    JOIN ar_items t ON t.id = a.target_id
    LEFT JOIN ar_items s ON s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
    WHERE NOT a.reversed AND t.distdate < y.start_date
),
ap_q AS (
    SELECT y.year_id, 'ap_prior' AS adjustment, a.id, a.source_doctype, a.source_docnumber, a.target_doctype,
           a.target_docnumber, a.target_paid, a.postdate, t.docdate AS target_docdate, s.id AS s_id,
           s.docdate AS s_docdate,
           CASE WHEN a.source_doctype = 'K' THEN a.target_paid
                WHEN a.source_doctype = 'C' AND s.id > 0 THEN a.target_paid ELSE 0 END AS counted
    FROM (SELECT DISTINCT * FROM ap_applications) a
    JOIN years y ON a.postdate BETWEEN y.start_date AND y.end_date
    JOIN ap_items t ON t.id = a.target_id
    LEFT JOIN ap_items s ON s.id = a.source_id AND s.distdate BETWEEN y.start_date AND y.end_date
    WHERE NOT a.reversed AND t.distdate < y.start_date
),
prior_lines AS (
    SELECT year_id, adjustment, id, CAST(counted AS DECIMAL(19, 2)) AS counted,
           CASE WHEN target_paid <> 0 AND (source_doctype IN ('K', 'R') OR (source_doctype = 'C' AND s_id > 0))
                THEN source_doctype || '-' || source_docnumber || ' / '
                     || CAST(CASE WHEN source_doctype IN ('K', 'R') THEN coalesce(s_docdate, postdate) ELSE s_docdate END AS VARCHAR)
                     || ' / ' || format('{:,.2f}', target_paid) || ' applied to ' || target_doctype || '-'
                     || target_docnumber || ' / ' || CAST(target_docdate AS VARCHAR) || ' on ' || CAST(postdate AS VARCHAR)
                     || chr(10)
                ELSE '' END AS line
    FROM (SELECT * FROM ar_q UNION ALL SELECT * FROM ap_q)
),
detail AS (SELECT * FROM open_lines UNION ALL SELECT * FROM prior_lines),
summary AS (
    SELECT year_id, adjustment, SUM(counted) AS total,
           chr(10) || chr(10) || 'Document Details:' || chr(10) || repeat('-', 45) || chr(10)
           || string_agg(line, '' ORDER BY id) AS text
    FROM detail GROUP BY year_id, adjustment
),
pairs AS (
    SELECT * FROM (VALUES
        ('ar_open', 1, 0, 1190, 1, 'AR', 'AR reversal'),
        ('ar_open', 1, 1, 4990, -1, 'Rev.', 'AR reversal'),
        ('ar_prior', 2, 0, 1190, -1, 'AR', 'Open Last Year/Closed This Year'),
        ('ar_prior', 2, 1, 4990, 1, 'Rev.', 'Open Last Year/Closed This Year'),
        ('ap_open', 3, 0, 2190, -1, 'AP', 'AP reversal'),
        ('ap_open', 3, 1, 6990, 1, 'Exp.', 'AP reversal'),
        ('ap_prior', 4, 0, 2190, 1, 'AP', 'Open Last Year/Closed This Year'),
        ('ap_prior', 4, 1, 6990, -1, 'Exp.', 'Open Last Year/Closed This Year')
    ) AS t(adjustment, pair_order, half, account_id, sign, label, reason)
),
present AS (
    SELECT s.year_id, s.adjustment, s.total, s.text,
           row_number() OVER (PARTITION BY s.year_id ORDER BY o.pair_order) AS pair_rank
    FROM summary s JOIN (SELECT DISTINCT adjustment, pair_order FROM pairs) o ON o.adjustment = s.adjustment
    WHERE s.total IS NOT NULL AND s.total <> 0
),
lines AS (
    SELECT pr.year_id, y.start_date, y.end_date,
           CAST(pr.pair_rank * 2 - 1 + p.half AS INTEGER) AS line_no,
           CAST(p.account_id AS BIGINT) AS account_id,
           CAST(pr.total * p.sign AS DECIMAL(18, 2)) AS amount,
           'Year Ending ' || CAST(y.end_date AS VARCHAR) || ' ' || p.label || ' Cash Accounting Adjustment; '
           || p.reason || pr.text AS notes
    FROM present pr JOIN pairs p ON p.adjustment = pr.adjustment JOIN years y ON y.year_id = pr.year_id
),
lyears AS (SELECT DISTINCT year_id, start_date, end_date FROM lines),
seqs AS (
    SELECT year_id,
           coalesce((SELECT max(sequence) FROM ledger), 0) + row_number() OVER (ORDER BY start_date, year_id) AS sequence
    FROM lyears
),
prefixes AS (SELECT year_id, start_date, 'CSHACC-' || CAST(year(end_date) AS VARCHAR) AS prefix FROM lyears),
counters AS (
    SELECT p.year_id, p.start_date, p.prefix,
           coalesce(TRY_CAST(regexp_extract(max(l.docnumber), '-([0-9]+)$', 1) AS BIGINT), 0) AS n
    FROM prefixes p LEFT JOIN ledger l ON starts_with(upper(l.docnumber), p.prefix)
    GROUP BY p.year_id, p.start_date, p.prefix
),
docs AS (
    SELECT year_id,
           prefix || '-' || right('000' || CAST(n + row_number() OVER (PARTITION BY prefix ORDER BY start_date, year_id) AS VARCHAR), 3)
               AS docnumber
    FROM counters
)
SELECT year_id, sequence FROM seqs
