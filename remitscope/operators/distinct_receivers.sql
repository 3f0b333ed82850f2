-- Report sheets: distinct non-null receiving currencies of the grid, numbered in code order.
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
  LEFT JOIN best r ON lower(c.receive_name) = r.k)
SELECT receive_currency, CAST(row_number() OVER (ORDER BY receive_currency) AS INTEGER) AS sheet_no
FROM (SELECT DISTINCT receive_currency FROM grid WHERE receive_currency IS NOT NULL)
