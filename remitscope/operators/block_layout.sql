-- Report placement of each grid slot: a band of ten rows per sender, six columns per slot.
WITH names AS (
  SELECT lower(name) AS k, ord, currencies FROM countries_ref
  UNION ALL
  SELECT lower(a.alias) AS k, ord, currencies FROM countries_ref, unnest(aliases) AS a(alias)),
best AS (SELECT k, arg_min_null(currencies[1], ord) AS cur FROM names GROUP BY k),
slots AS (
  SELECT row_no, send_name, receive_name, 1 AS slot, 'ticket size 1' AS ticket_type, ticket_1 AS ticket_size FROM corridor_rows
  UNION ALL SELECT row_no, send_name, receive_name, 2, 'ticket size 2', ticket_2 FROM corridor_rows
  UNION ALL SELECT row_no, send_name, receive_name, 3, 'ticket size 3', ticket_3 FROM corridor_rows),
grid AS (
  SELECT c.row_no, c.slot, c.ticket_type, c.ticket_size, s.cur AS send_currency, r.cur AS receive_currency
  FROM slots c
  LEFT JOIN best s ON lower(c.send_name) = s.k
  LEFT JOIN best r ON lower(c.receive_name) = r.k)
SELECT receive_currency AS sheet, row_no, slot, send_currency AS country_send, ticket_size,
  CAST(10 * (dense_rank() OVER (PARTITION BY receive_currency ORDER BY send_currency NULLS LAST) - 1) AS INTEGER) AS start_row,
  CAST(6 * (row_number() OVER (PARTITION BY receive_currency, send_currency
                              ORDER BY ticket_size NULLS LAST, ticket_type, row_no) - 1) AS INTEGER) AS start_col
FROM grid WHERE receive_currency IS NOT NULL
