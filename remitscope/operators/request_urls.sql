-- Request address of every requestable slot of the corridors the country-addressed provider serves.
WITH {{country_match}},
codes AS (
  SELECT iso2, CASE WHEN count(*) = 1 THEN any_value(currency) END AS currency
  FROM iso_currency GROUP BY iso2),
kept AS (
  SELECT r.*, v.currency AS receive_currency
  FROM resolved_rows r LEFT JOIN codes v ON r.receive_iso2 = v.iso2
  WHERE r.send_name IS NOT NULL AND r.send_iso2 IS NOT NULL
    AND lower(r.send_iso2) NOT IN ('cn', 'kr', 'om', 'kw', 'ca')),
slots AS (
  SELECT row_no, send_iso2, receive_iso2, receive_currency, 1 AS slot, ticket_1 AS t FROM kept
  UNION ALL SELECT row_no, send_iso2, receive_iso2, receive_currency, 2, ticket_2 FROM kept
  UNION ALL SELECT row_no, send_iso2, receive_iso2, receive_currency, 3, ticket_3 FROM kept)
SELECT row_no, slot,
  'https://orbit-remit.test/' || lower(send_iso2) || '/en/web/send-money/start?ReceiveCountry='
  || upper(receive_iso2) || '&ISOCurrency=' || receive_currency || '&SendAmount='
  || regexp_replace(CAST(CAST(t AS DECIMAL(38, 10)) AS VARCHAR), '\.?0+$', '')
  || '&FundsOut=BA&FundsIn=BA' AS url
FROM slots
WHERE t IS NOT NULL AND NOT isnan(t) AND t <> 0
