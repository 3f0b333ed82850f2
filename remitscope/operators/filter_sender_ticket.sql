-- Distinct quotes sent from USD at a parsed ticket of exactly 1000.
WITH q AS (
  SELECT DISTINCT seq, run_id, country_send, country_receive, company_name,
    TRY_CAST(replace(regexp_extract(ticket_size, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS ticket_size
  FROM quote_snapshots)
SELECT seq, run_id, country_receive, company_name, ticket_size FROM q
WHERE country_send = 'USD' AND ticket_size = 1000.0
