-- Dropdown option rows whose text is one to three characters long; repeats kept.
SELECT run_id, company_name, side, country_send, pos, text
FROM site_offers WHERE length(text) BETWEEN 1 AND 3
