-- Captures that have a page, with the page length in characters instead of the page.
SELECT seq, run_id, company_name, country_send, country_receive, ticket_size, final_url, captured_at,
  CAST(length(html) AS BIGINT) AS html_chars
FROM page_captures WHERE html IS NOT NULL
