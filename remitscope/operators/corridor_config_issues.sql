-- Corridor rows with at least one configuration issue, issues sorted.
WITH {{country_match}},
names AS (
  SELECT lower(name) AS k, ord, currencies FROM countries_ref
  UNION ALL
  SELECT lower(a.alias) AS k, ord, currencies FROM countries_ref, unnest(aliases) AS a(alias)),
by_name AS (SELECT k, arg_min_null(currencies[1], ord) AS cur FROM names GROUP BY k),
rows AS (
  SELECT r.*, s.cur AS send_currency, v.cur AS receive_currency
  FROM resolved_rows r
  LEFT JOIN by_name s ON lower(r.send_name) = s.k
  LEFT JOIN by_name v ON lower(r.receive_name) = v.k),
flagged AS (
  SELECT row_no, list_sort(list_filter([
    CASE WHEN send_currency IS NULL THEN 'unresolved_send' END,
    CASE WHEN receive_currency IS NULL THEN 'unresolved_receive' END,
    CASE WHEN send_iso2 IS NOT NULL AND send_iso2 = receive_iso2 THEN 'same_country' END,
    CASE WHEN ticket_1 IS NULL OR isnan(ticket_1) OR ticket_2 IS NULL OR isnan(ticket_2)
           OR ticket_3 IS NULL OR isnan(ticket_3) THEN 'blank_ticket' END,
    CASE WHEN ticket_1 = 0 OR ticket_2 = 0 OR ticket_3 = 0 THEN 'zero_ticket' END,
    CASE WHEN EXISTS (SELECT 1 FROM rows o WHERE o.row_no < rows.row_no
                        AND o.send_currency = rows.send_currency
                        AND o.receive_currency = rows.receive_currency) THEN 'repeated_pair' END
  ], lambda x: x IS NOT NULL)) AS issues
  FROM rows)
SELECT row_no, issues FROM flagged WHERE len(issues) > 0
