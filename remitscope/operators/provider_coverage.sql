-- Per run and provider: distinct quotes, distinct corridor-ticket keys and keys with a usable rate.
WITH q AS (SELECT DISTINCT seq, run_id, company_name, country_send, country_receive, ticket_size, fx_rate_3
           FROM quote_snapshots),
p AS (
  SELECT seq, run_id, company_name, country_send, country_receive,
    TRY_CAST(replace(regexp_extract(ticket_size, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS ticket,
    TRY_CAST(replace(regexp_extract(fx_rate_3, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS rate
  FROM q),
k AS (
  SELECT run_id, company_name, country_send, country_receive, ticket, count(*) AS n,
    max(CASE WHEN rate IS NOT NULL AND rate <> 0 THEN 1 ELSE 0 END) AS rated
  FROM p GROUP BY run_id, company_name, country_send, country_receive, ticket)
SELECT run_id, company_name, CAST(sum(n) AS BIGINT) AS n_quotes, count(*) AS n_keys,
  CAST(sum(rated) AS BIGINT) AS n_rated, sum(rated) / count(*) AS rated_share
FROM k GROUP BY run_id, company_name
