-- Shared CTEs: the most similar official country name for every corridor name.
-- Names are normalised (non-word characters to spaces, lower-cased, trimmed) and
-- scored round_half_even(200 * LCS / (len(a) + len(b))); the highest score wins,
-- ties to the lowest ord.  Names empty after normalising get no match.
country_norm AS (
  SELECT ord, iso2, trim(lower(regexp_replace(name, '[^\p{L}\p{N}_]', ' ', 'g'))) AS b
  FROM countries_ref),
name_norm AS (
  SELECT DISTINCT name, trim(lower(regexp_replace(name, '[^\p{L}\p{N}_]', ' ', 'g'))) AS a
  FROM (SELECT send_name AS name FROM corridor_rows UNION ALL SELECT receive_name FROM corridor_rows)
  WHERE name IS NOT NULL),
name_pairs AS (
  SELECT name, a, b, ord, iso2,
    list_reduce(range(1, length(a) + 1), lambda prev, i:
      list_reduce(range(1, length(b) + 1), lambda cur, j:
        list_append(cur, CASE WHEN substr(a, i, 1) = substr(b, j, 1) THEN prev[j] + 1
                              ELSE greatest(prev[j + 1], cur[j]) END), [0]),
      list_resize([0], length(b) + 1, 0))[-1] AS lcs
  FROM name_norm, country_norm
  WHERE length(a) > 0),
country_match AS (
  SELECT name, iso2, score FROM (
    SELECT name, ord, iso2, CAST(round_even(200.0 * lcs / (length(a) + length(b)), 0) AS INTEGER) AS score
    FROM name_pairs)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY score DESC, ord) = 1),
resolved_rows AS (
  SELECT c.*, s.iso2 AS send_iso2, s.score AS send_score, r.iso2 AS receive_iso2, r.score AS receive_score
  FROM corridor_rows c
  LEFT JOIN country_match s ON c.send_name = s.name
  LEFT JOIN country_match r ON c.receive_name = r.name)
