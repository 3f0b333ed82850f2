-- Ticket, rate and fee texts of each distinct quote as doubles.
WITH q AS (SELECT DISTINCT * FROM quote_snapshots)
SELECT seq,
  TRY_CAST(replace(regexp_extract(ticket_size, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS ticket_size,
  TRY_CAST(replace(regexp_extract(fx_rate_3, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS fx_rate_3,
  TRY_CAST(replace(regexp_extract(service_fee, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS service_fee
FROM q
