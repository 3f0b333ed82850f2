-- Every run crossed with every grid slot, joined to the quotes of the same currencies and ticket.
WITH names AS (
  SELECT lower(name) AS k, ord, currencies FROM countries_ref
  UNION ALL
  SELECT lower(a.alias) AS k, ord, currencies FROM countries_ref, unnest(aliases) AS a(alias)),
best AS (SELECT k, arg_min_null(currencies[1], ord) AS cur FROM names GROUP BY k),
slots AS (
  SELECT row_no, send_name, receive_name, 1 AS slot, ticket_1 AS ticket_size FROM corridor_rows
  UNION ALL SELECT row_no, send_name, receive_name, 2, ticket_2 FROM corridor_rows
  UNION ALL SELECT row_no, send_name, receive_name, 3, ticket_3 FROM corridor_rows),
grid AS (
  SELECT c.row_no, c.slot, c.ticket_size, s.cur AS send_currency, r.cur AS receive_currency
  FROM slots c
  LEFT JOIN best s ON lower(c.send_name) = s.k
  LEFT JOIN best r ON lower(c.receive_name) = r.k),
runs AS (SELECT DISTINCT run_id FROM quote_snapshots),
q AS (
  SELECT DISTINCT seq, run_id, company_name, country_send, country_receive,
    TRY_CAST(replace(regexp_extract(ticket_size, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS t
  FROM quote_snapshots)
SELECT r.run_id, g.row_no, g.slot, g.send_currency AS country_send, g.receive_currency AS country_receive,
  g.ticket_size, q.seq, q.company_name
FROM runs r CROSS JOIN grid g
LEFT JOIN q ON q.run_id = r.run_id AND q.country_send = g.send_currency
  AND q.country_receive = g.receive_currency AND q.t = g.ticket_size
