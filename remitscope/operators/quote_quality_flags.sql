-- Doubtful-quote flags over priced quotes; configured tickets come from name-resolved corridor pairs.
WITH {{priced_quotes}},
names AS (
  SELECT lower(name) AS k, ord, currencies FROM countries_ref
  UNION ALL
  SELECT lower(a.alias) AS k, ord, currencies FROM countries_ref, unnest(aliases) AS a(alias)),
best AS (SELECT k, arg_min_null(currencies[1], ord) AS cur FROM names GROUP BY k),
configured AS (
  SELECT DISTINCT s.cur AS send, r.cur AS recv, t.ticket
  FROM corridor_rows c
  LEFT JOIN best s ON lower(c.send_name) = s.k
  LEFT JOIN best r ON lower(c.receive_name) = r.k,
  unnest([c.ticket_1, c.ticket_2, c.ticket_3]) AS t(ticket)
  WHERE t.ticket IS NOT NULL)
SELECT q.seq,
  q.service_fee > q.ticket_size AS fee_over_ticket,
  q.ticket_size IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM configured g
    WHERE g.send = q.country_send AND g.recv = q.country_receive AND g.ticket = q.ticket_size) AS unrequested_ticket,
  q.ticket_size IS NULL OR q.fx_rate_3 IS NULL OR q.service_fee IS NULL OR q.timestamp IS NULL AS unreadable,
  CASE WHEN q.timestamp IS NOT NULL THEN
    CAST(q.timestamp AS DATE) < TRY_CAST(substr(q.run_id, 1, 10) AS DATE)
    OR CAST(q.timestamp AS DATE) >= TRY_CAST(substr(q.run_id, 1, 10) AS DATE) + 7 END AS out_of_week
FROM priced q
