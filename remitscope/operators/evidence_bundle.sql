-- Screenshot files with the request parts read from their path, size and emptiness.
WITH f AS (
  SELECT path, content,
    regexp_full_match(path, '^runs/([^/]+)/screenshots/([^/]+)/([^/_]+)_([^/_]+)_(\d+)\.png$') AS ok
  FROM evidence_files)
SELECT path,
  CASE WHEN ok THEN regexp_extract(path, '^runs/([^/]+)/', 1) END AS run_id,
  CASE WHEN ok THEN regexp_extract(path, '/screenshots/([^/]+)/', 1) END AS company_name,
  CASE WHEN ok THEN regexp_extract(path, '/([^/_]+)_([^/_]+)_(\d+)\.png$', 1) END AS send_code,
  CASE WHEN ok THEN regexp_extract(path, '/([^/_]+)_([^/_]+)_(\d+)\.png$', 2) END AS receive_code,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(path, '_(\d+)\.png$', 1) AS BIGINT) END AS ticket,
  CAST(octet_length(content) AS BIGINT) AS bytes,
  octet_length(content) = 0 AS empty
FROM f
