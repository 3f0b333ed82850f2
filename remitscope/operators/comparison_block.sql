-- Providers side by side per run, corridor and ticket: each provider's lowest-seq quote, attributes as rows.
WITH {{priced_quotes}},
texts AS (
  SELECT run_id, country_send, country_receive, ticket_size, company_name, seq, [
    country_send, country_receive,
    regexp_replace(CAST(CAST(ticket_size AS DECIMAL(38, 4)) AS VARCHAR), '\.?0+$', ''),
    strftime(timestamp, '%Y-%m-%d %H:%M:%S'),
    regexp_replace(CAST(CAST(fx_rate_3 AS DECIMAL(38, 4)) AS VARCHAR), '\.?0+$', ''),
    regexp_replace(CAST(CAST(service_fee AS DECIMAL(38, 4)) AS VARCHAR), '\.?0+$', ''),
    regexp_replace(CAST(CAST(amount_receive AS DECIMAL(38, 4)) AS VARCHAR), '\.?0+$', ''),
    regexp_replace(CAST(CAST(bps AS DECIMAL(38, 4)) AS VARCHAR), '\.?0+$', '')] AS v
  FROM priced),
firsts AS (
  SELECT run_id, country_send, country_receive, ticket_size,
    arg_min(v, seq) FILTER (WHERE company_name = 'meridian') AS meridian,
    arg_min(v, seq) FILTER (WHERE company_name = 'lumen') AS lumen,
    arg_min(v, seq) FILTER (WHERE company_name = 'orbit') AS orbit
  FROM texts GROUP BY run_id, country_send, country_receive, ticket_size),
attrs(i, attribute) AS (VALUES (1, 'country_send'), (2, 'country_receive'), (3, 'ticket_size'),
  (4, 'timestamp'), (5, 'fx_rate_3'), (6, 'service_fee'), (7, 'amount_receive'), (8, 'bps'))
SELECT f.run_id, f.country_send, f.country_receive, f.ticket_size, a.attribute,
  f.meridian[a.i] AS meridian, f.lumen[a.i] AS lumen, f.orbit[a.i] AS orbit
FROM firsts f CROSS JOIN attrs a
