-- Each corridor end's currency: an exact override name first, else the currency numbered like the matched country.
WITH names AS (
  SELECT lower(name) AS k, ord, numeric FROM countries_ref
  UNION ALL
  SELECT lower(a.alias) AS k, ord, numeric FROM countries_ref, unnest(aliases) AS a(alias)),
best AS (SELECT k, arg_min_null(numeric, ord) AS numeric FROM names GROUP BY k),
coded AS (SELECT b.k, cr.code FROM best b LEFT JOIN currency_ref cr ON cr.numeric = b.numeric)
SELECT c.row_no,
  CASE WHEN os.name IS NOT NULL THEN os.currency ELSE cs.code END AS send_currency,
  CASE WHEN orr.name IS NOT NULL THEN orr.currency ELSE cr.code END AS receive_currency
FROM corridor_rows c
LEFT JOIN name_overrides os ON os.name = c.send_name
LEFT JOIN name_overrides orr ON orr.name = c.receive_name
LEFT JOIN coded cs ON cs.k = lower(c.send_name)
LEFT JOIN coded cr ON cr.k = lower(c.receive_name)
