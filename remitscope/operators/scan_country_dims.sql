-- Every official name and alias of each country, lower-cased, with its codes and first currency.
WITH names AS (
  SELECT ord, iso2, numeric, currencies, name AS n, true AS official FROM countries_ref
  UNION ALL
  SELECT ord, iso2, numeric, currencies, a.alias, false FROM countries_ref, unnest(aliases) AS a(alias))
SELECT lower(n) AS name_key, ord, any_value(iso2) AS iso2, any_value(numeric) AS numeric,
  any_value(currencies[1]) AS currency, bool_or(official) AS is_official
FROM names WHERE n IS NOT NULL
GROUP BY lower(n), ord
