-- The anchor's first quote rate per run, corridor and ticket, with the previous run's rate and the move.
WITH {{priced_quotes}}
SELECT run_id, country_send, country_receive, ticket_size, anchor_seq, anchor_rate,
  lag(run_id) OVER w AS prev_run_id,
  lag(anchor_rate) OVER w AS prev_rate,
  anchor_rate - lag(anchor_rate) OVER w AS rate_change,
  CASE WHEN lag(anchor_rate) OVER w <> 0
       THEN CAST(round_even(10000 * (anchor_rate / lag(anchor_rate) OVER w - 1), 0) AS BIGINT) END AS change_bps
FROM priced_anchor
WINDOW w AS (PARTITION BY country_send, country_receive, ticket_size ORDER BY run_id)
