-- Per run and provider, the distinct rows of the last applied file (files applied by their lowest seq).
WITH files AS (SELECT source_file, min(seq) AS first_seq FROM quote_snapshots GROUP BY source_file),
parts AS (SELECT DISTINCT run_id, company_name, source_file FROM quote_snapshots),
latest AS (
  SELECT p.run_id, p.company_name, arg_max(p.source_file, (f.first_seq, p.source_file)) AS source_file
  FROM parts p JOIN files f ON f.source_file = p.source_file
  GROUP BY p.run_id, p.company_name)
SELECT DISTINCT q.seq, q.run_id, q.company_name, q.source_file, q.country_send, q.country_receive, q.ticket_size,
  q.timestamp, q.fx_rate_3, q.service_fee
FROM quote_snapshots q
JOIN latest l ON l.run_id = q.run_id AND l.company_name = q.company_name AND l.source_file = q.source_file
