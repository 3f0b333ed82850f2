-- Each quote's first anchor quote (lowest seq) with the same run, corridor and parsed ticket.
WITH q AS (SELECT DISTINCT * FROM quote_snapshots),
p AS (
  SELECT seq, run_id, country_send, country_receive, company_name,
    TRY_CAST(replace(regexp_extract(ticket_size, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS ticket,
    TRY_CAST(replace(regexp_extract(fx_rate_3, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS rate
  FROM q),
a AS (
  SELECT run_id, country_send, country_receive, ticket, min(seq) AS anchor_seq, arg_min_null(rate, seq) AS anchor_rate
  FROM p WHERE company_name = 'meridian' AND ticket IS NOT NULL
  GROUP BY run_id, country_send, country_receive, ticket)
SELECT p.seq, a.anchor_seq, a.anchor_rate
FROM p LEFT JOIN a
  ON p.run_id = a.run_id AND p.country_send = a.country_send AND p.country_receive = a.country_receive AND p.ticket = a.ticket
