-- Tickets of each offered pair's lowest-numbered configured row, else one default ticket.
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
senders AS (
  SELECT DISTINCT o.run_id, o.company_name, o.text AS country_send
  FROM site_offers o
  WHERE o.side = 'send' AND length(o.text) BETWEEN 1 AND 3
    AND o.text IN (SELECT send_currency FROM configured WHERE send_currency IS NOT NULL)),
corridors AS (
  SELECT DISTINCT o.run_id, o.company_name, o.country_send, o.text AS country_receive
  FROM site_offers o
  JOIN (SELECT DISTINCT send_currency, receive_currency FROM configured
        WHERE send_currency IS NOT NULL AND receive_currency IS NOT NULL) p
    ON p.send_currency = o.country_send AND p.receive_currency = o.text
  JOIN senders s ON s.run_id = o.run_id AND s.company_name = o.company_name AND s.country_send = o.country_send
  WHERE o.side = 'receive' AND length(o.text) BETWEEN 1 AND 3),
pairs AS (SELECT DISTINCT run_id, country_send, country_receive FROM corridors),
firsts AS (
  SELECT send_currency, receive_currency, min(row_no) AS row_no
  FROM configured WHERE send_currency IS NOT NULL AND receive_currency IS NOT NULL
  GROUP BY send_currency, receive_currency),
picked AS (
  SELECT p.run_id, p.country_send, p.country_receive, c.row_no, c.ticket_1, c.ticket_2, c.ticket_3
  FROM pairs p
  LEFT JOIN firsts f ON f.send_currency = p.country_send AND f.receive_currency = p.country_receive
  LEFT JOIN configured c ON c.row_no = f.row_no)
SELECT run_id, country_send, country_receive, 1 AS slot, row_no, ticket_1 AS ticket_size FROM picked WHERE row_no IS NOT NULL
UNION ALL SELECT run_id, country_send, country_receive, 2, row_no, ticket_2 FROM picked WHERE row_no IS NOT NULL
UNION ALL SELECT run_id, country_send, country_receive, 3, row_no, ticket_3 FROM picked WHERE row_no IS NOT NULL
UNION ALL SELECT run_id, country_send, country_receive, 0, NULL, 1000.0 FROM picked WHERE row_no IS NULL
