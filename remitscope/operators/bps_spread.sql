-- Spread in basis points against the anchor, with the reason for a zero or null.
WITH q AS (SELECT DISTINCT * FROM quote_snapshots),
p AS (
  SELECT seq, run_id, country_send, country_receive, company_name,
    TRY_CAST(replace(regexp_extract(ticket_size, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS ticket,
    TRY_CAST(replace(regexp_extract(fx_rate_3, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS rate
  FROM q),
a AS (
  SELECT run_id, country_send, country_receive, ticket, min(seq) AS anchor_seq, arg_min_null(rate, seq) AS anchor_rate
  FROM p WHERE company_name = 'meridian' AND ticket IS NOT NULL
  GROUP BY run_id, country_send, country_receive, ticket),
j AS (
  SELECT p.*, a.anchor_seq, a.anchor_rate FROM p LEFT JOIN a
    ON p.run_id = a.run_id AND p.country_send = a.country_send AND p.country_receive = a.country_receive AND p.ticket = a.ticket)
SELECT seq,
  CASE WHEN company_name = 'meridian' THEN 0
       WHEN rate IS NULL THEN 0
       WHEN rate = 0 THEN NULL
       WHEN anchor_seq IS NULL THEN 0
       WHEN anchor_rate IS NULL THEN 0
       ELSE CAST(round_even(10000 * (anchor_rate / rate - 1), 0) AS BIGINT) END AS bps,
  CASE WHEN company_name = 'meridian' THEN 'anchor'
       WHEN rate IS NULL THEN 'no_rate'
       WHEN rate = 0 THEN 'zero_rate'
       WHEN anchor_seq IS NULL THEN 'no_anchor'
       WHEN anchor_rate IS NULL THEN 'no_anchor_rate'
       ELSE 'ok' END AS bps_status
FROM j
