-- Sorted distinct one-to-three-character option texts per run, provider, side and sender.
SELECT run_id, company_name, side, country_send, list_sort(list(DISTINCT text)) AS codes
FROM site_offers WHERE length(text) BETWEEN 1 AND 3
GROUP BY run_id, company_name, side, country_send
