-- Position by receiving currency, sending currency, then arrival.
WITH q AS (SELECT DISTINCT seq, country_receive, country_send FROM quote_snapshots)
SELECT seq, country_receive, country_send,
  row_number() OVER (ORDER BY country_receive, country_send, seq) AS rank
FROM q
