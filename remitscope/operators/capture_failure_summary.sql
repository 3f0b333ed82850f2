-- Captures per run, provider and outcome kind, with the kind's share of the run's captures.
WITH k AS (
  SELECT run_id, company_name,
    CASE WHEN html IS NOT NULL THEN 'ok'
         WHEN error IS NULL THEN 'unknown'
         ELSE trim(split_part(error, ':', 1), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') END AS kind
  FROM page_captures),
c AS (SELECT run_id, company_name, kind, count(*) AS n FROM k GROUP BY ALL)
SELECT run_id, company_name, kind, n, n / sum(n) OVER (PARTITION BY run_id, company_name) AS share FROM c
