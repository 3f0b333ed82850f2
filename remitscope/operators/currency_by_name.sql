-- Each corridor end's main currency through an exact lower-cased name or alias match (lowest ord wins).
WITH names AS (
  SELECT lower(name) AS k, ord, currencies FROM countries_ref
  UNION ALL
  SELECT lower(a.alias) AS k, ord, currencies FROM countries_ref, unnest(aliases) AS a(alias)),
best AS (SELECT k, arg_min_null(currencies[1], ord) AS cur FROM names GROUP BY k)
SELECT c.row_no, s.cur AS send_currency, r.cur AS receive_currency
FROM corridor_rows c
LEFT JOIN best s ON lower(c.send_name) = s.k
LEFT JOIN best r ON lower(c.receive_name) = r.k
