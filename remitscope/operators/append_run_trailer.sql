-- Distinct quotes plus one trailer per run and provider with the smallest timestamp text.
WITH q AS (SELECT DISTINCT * FROM quote_snapshots)
SELECT seq, run_id, company_name, country_send, country_receive, ticket_size, timestamp, fx_rate_3, service_fee,
  false AS is_trailer FROM q
UNION ALL
SELECT NULL, run_id, company_name, NULL, NULL, NULL, min(timestamp), NULL, NULL, true
FROM q GROUP BY run_id, company_name
