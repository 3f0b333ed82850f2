-- Offered receivers per run and sender, sorted, cut before the sender's own currency.
WITH r AS (
  SELECT DISTINCT run_id, company_name, country_send, text FROM site_offers
  WHERE side = 'receive' AND length(text) BETWEEN 1 AND 3),
m AS (
  SELECT run_id, company_name, country_send, bool_or(text = country_send) AS has_own
  FROM r GROUP BY run_id, company_name, country_send)
SELECT r.run_id, r.company_name, r.country_send, r.text AS country_receive
FROM r JOIN m
  ON r.run_id = m.run_id AND r.company_name = m.company_name AND r.country_send IS NOT DISTINCT FROM m.country_send
WHERE NOT coalesce(m.has_own, false) OR r.text < r.country_send
