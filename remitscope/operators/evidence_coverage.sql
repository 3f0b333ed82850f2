-- Per screenshot path on either side: successful captures naming it, and whether a (non-empty) file exists.
WITH {{country_match}},
paths AS (
  SELECT 'runs/' || p.run_id || '/screenshots/' || p.company_name || '/'
    || CASE p.company_name WHEN 'lumen' THEN p.country_send WHEN 'orbit' THEN r.send_iso2 END || '_'
    || CASE p.company_name WHEN 'lumen' THEN p.country_receive WHEN 'orbit' THEN r.receive_iso2 END || '_'
    || CAST(CAST(trunc(TRY_CAST(replace(regexp_extract(p.ticket_size, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE)) AS BIGINT) AS VARCHAR)
    || '.png' AS path
  FROM page_captures p LEFT JOIN resolved_rows r ON p.row_no = r.row_no
  WHERE p.html IS NOT NULL),
caps AS (SELECT path, count(*) AS n FROM paths WHERE path IS NOT NULL GROUP BY path),
files AS (SELECT path, octet_length(content) = 0 AS empty_file FROM evidence_files)
SELECT coalesce(c.path, f.path) AS path, coalesce(c.n, 0) AS n_captures,
  f.path IS NOT NULL AS has_file, f.empty_file
FROM caps c FULL OUTER JOIN files f ON c.path = f.path
