-- Each provider's first readable fee per run, corridor and ticket, with the previous run's fee and the change.
WITH {{priced_quotes}},
firsts AS (
  SELECT run_id, company_name, country_send, country_receive, ticket_size, arg_min(service_fee, seq) AS service_fee
  FROM priced WHERE service_fee IS NOT NULL AND ticket_size IS NOT NULL
  GROUP BY run_id, company_name, country_send, country_receive, ticket_size)
SELECT run_id, company_name, country_send, country_receive, ticket_size, service_fee,
  lag(run_id) OVER w AS prev_run_id, lag(service_fee) OVER w AS prev_fee,
  service_fee - lag(service_fee) OVER w AS fee_change
FROM firsts
WINDOW w AS (PARTITION BY company_name, country_send, country_receive, ticket_size ORDER BY run_id)
