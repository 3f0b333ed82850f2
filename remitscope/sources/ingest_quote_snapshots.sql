-- Distinct snapshot rows whose timestamp reads in either layout, typed; row_index dropped.
WITH q AS (SELECT DISTINCT * FROM quote_snapshots),
t AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(timestamp, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
        THEN try_strptime(timestamp, '%m/%d/%Y %H:%M')
    END AS ts
  FROM q)
SELECT seq, run_id, source_file, country_send, country_receive, company_name, ticket_size, ts AS timestamp,
  fx_rate_3, service_fee
FROM t WHERE ts IS NOT NULL
