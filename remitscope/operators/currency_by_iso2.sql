-- Each resolved code's currency from the code workbook; a code listed twice gives null.
WITH {{country_match}},
codes AS (
  SELECT iso2, CASE WHEN count(*) = 1 THEN any_value(currency) END AS currency
  FROM iso_currency GROUP BY iso2)
SELECT r.row_no, s.currency AS send_currency, v.currency AS receive_currency
FROM resolved_rows r
LEFT JOIN codes s ON r.send_iso2 = s.iso2
LEFT JOIN codes v ON r.receive_iso2 = v.iso2
