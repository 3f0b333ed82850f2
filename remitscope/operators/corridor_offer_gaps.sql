-- Per run and provider: offered pairs nobody configured, and configured pairs the site did not offer.
WITH names AS (
  SELECT lower(name) AS k, ord, numeric FROM countries_ref
  UNION ALL
  SELECT lower(a.alias) AS k, ord, numeric FROM countries_ref, unnest(aliases) AS a(alias)),
best AS (SELECT k, arg_min_null(numeric, ord) AS numeric FROM names GROUP BY k),
coded AS (SELECT b.k, cr.code FROM best b LEFT JOIN currency_ref cr ON cr.numeric = b.numeric),
configured AS (
  SELECT c.row_no, c.ticket_1, c.ticket_2, c.ticket_3,
    CASE WHEN os.name IS NOT NULL THEN os.currency ELSE cs.code END AS send_currency,
    CASE WHEN orr.name IS NOT NULL THEN orr.currency ELSE cr.code END AS receive_currency
  FROM corridor_rows c
  LEFT JOIN name_overrides os ON os.name = c.send_name
  LEFT JOIN name_overrides orr ON orr.name = c.receive_name
  LEFT JOIN coded cs ON cs.k = lower(c.send_name)
  LEFT JOIN coded cr ON cr.k = lower(c.receive_name)),
pairs AS (
  SELECT DISTINCT send_currency AS country_send, receive_currency AS country_receive FROM configured
  WHERE send_currency IS NOT NULL AND receive_currency IS NOT NULL),
senders AS (
  SELECT DISTINCT run_id, company_name, text AS country_send FROM site_offers
  WHERE side = 'send' AND length(text) BETWEEN 1 AND 3),
offered AS (
  SELECT DISTINCT o.run_id, o.company_name, o.country_send, o.text AS country_receive
  FROM site_offers o
  JOIN senders s ON s.run_id = o.run_id AND s.company_name = o.company_name AND s.country_send = o.country_send
  WHERE o.side = 'receive' AND length(o.text) BETWEEN 1 AND 3),
lists AS (SELECT DISTINCT run_id, company_name FROM site_offers)
SELECT o.run_id, o.company_name, o.country_send, o.country_receive, 'not_configured' AS gap
FROM offered o
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.country_send = o.country_send AND p.country_receive = o.country_receive)
UNION ALL
SELECT l.run_id, l.company_name, p.country_send, p.country_receive, 'not_offered' AS gap
FROM lists l CROSS JOIN pairs p
WHERE NOT EXISTS (SELECT 1 FROM offered o WHERE o.run_id = l.run_id AND o.company_name = l.company_name
                    AND o.country_send = p.country_send AND o.country_receive = p.country_receive)
