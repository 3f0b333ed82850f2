-- Per provider: distinct rows and the five lowest seq.
WITH q AS (SELECT DISTINCT seq, company_name FROM quote_snapshots)
SELECT company_name, count(*) AS n_rows, list(seq ORDER BY seq)[1:5] AS first_seqs
FROM q GROUP BY company_name
