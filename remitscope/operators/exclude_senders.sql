-- Corridor rows whose resolved sending code is known and not on the exclusion list.
WITH {{country_match}}
SELECT row_no, send_iso2 FROM resolved_rows
WHERE send_name IS NOT NULL AND send_iso2 IS NOT NULL
  AND lower(send_iso2) NOT IN ('cn', 'kr', 'om', 'kw', 'ca')
