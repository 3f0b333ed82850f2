-- Each provider's 'ok' spread per corridor and ticket, with the previous run's and the change.
WITH {{priced_quotes}}
, firsts AS (
  SELECT run_id, company_name, country_send, country_receive, ticket_size, arg_min(bps, seq) AS bps
  FROM priced WHERE bps_status = 'ok'
  GROUP BY run_id, company_name, country_send, country_receive, ticket_size)
SELECT run_id, company_name, country_send, country_receive, ticket_size, bps,
  lag(run_id) OVER w AS prev_run_id, lag(bps) OVER w AS prev_bps, bps - lag(bps) OVER w AS change
FROM firsts
WINDOW w AS (PARTITION BY company_name, country_send, country_receive, ticket_size ORDER BY run_id)
