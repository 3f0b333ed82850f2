-- Screenshot path of each capture: currency codes for lumen, resolved country codes for orbit.
WITH {{country_match}}
SELECT p.seq,
  'runs/' || p.run_id || '/screenshots/' || p.company_name || '/'
  || CASE p.company_name WHEN 'lumen' THEN p.country_send WHEN 'orbit' THEN r.send_iso2 END || '_'
  || CASE p.company_name WHEN 'lumen' THEN p.country_receive WHEN 'orbit' THEN r.receive_iso2 END || '_'
  || CAST(CAST(trunc(TRY_CAST(replace(regexp_extract(p.ticket_size, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE)) AS BIGINT) AS VARCHAR)
  || '.png' AS path
FROM page_captures p
LEFT JOIN resolved_rows r ON p.row_no = r.row_no
