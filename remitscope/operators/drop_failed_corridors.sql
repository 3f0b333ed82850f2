-- Orbit captures of corridors (run and corridor row) in which no capture failed.
WITH o AS (
  SELECT seq, run_id, row_no,
    html IS NULL
    OR NOT (contains(final_url, 'start') OR contains(final_url, 'estimate-details'))
    OR (contains(final_url, 'estimate-details') AND NOT contains(final_url, 'start')
        AND NOT regexp_matches(html, '(?i)<[a-z][^>]*\sid\s*=\s*["'']?input-estimate_details_sender_field["''\s/>]'))
    AS failed
  FROM page_captures WHERE company_name = 'orbit')
SELECT seq, run_id, row_no FROM o
QUALIFY NOT bool_or(coalesce(failed, true)) OVER (PARTITION BY run_id, row_no)
