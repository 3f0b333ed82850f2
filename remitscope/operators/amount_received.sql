-- (ticket - fee) * rate, rounded half to even at four decimals.
WITH q AS (SELECT DISTINCT * FROM quote_snapshots),
p AS (
  SELECT seq,
    TRY_CAST(replace(regexp_extract(ticket_size, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS ticket_size,
    TRY_CAST(replace(regexp_extract(service_fee, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS service_fee,
    TRY_CAST(replace(regexp_extract(fx_rate_3, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS fx_rate_3
  FROM q)
SELECT seq, ticket_size, service_fee, fx_rate_3,
  round_even((ticket_size - service_fee) * fx_rate_3 * 10000, 0) / 10000 AS amount_receive
FROM p
