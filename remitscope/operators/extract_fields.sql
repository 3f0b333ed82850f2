-- The transfer amount printed on each stored page, null when absent or empty.
SELECT seq, NULLIF(regexp_extract(html, 'Transfer amount</span><span>([\d.,]+)\s[A-Z]{3}', 1), '') AS value
FROM page_captures WHERE html IS NOT NULL
