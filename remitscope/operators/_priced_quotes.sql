-- Shared CTEs: every distinct quote parsed and priced against the first anchor quote of its key (``priced``).
priced_distinct AS (SELECT DISTINCT * FROM quote_snapshots),
priced_parsed AS (
  SELECT seq, run_id, country_send, country_receive, company_name,
    TRY_CAST(replace(regexp_extract(ticket_size, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS ticket_size,
    CASE
      WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(timestamp, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
        THEN try_strptime(timestamp, '%m/%d/%Y %H:%M')
    END AS timestamp,
    TRY_CAST(replace(regexp_extract(fx_rate_3, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS fx_rate_3,
    TRY_CAST(replace(regexp_extract(service_fee, '[\d,]+(\.\d+)?', 0), ',', '') AS DOUBLE) AS service_fee
  FROM priced_distinct),
priced_anchor AS (
  SELECT run_id, country_send, country_receive, ticket_size,
    min(seq) AS anchor_seq, arg_min_null(fx_rate_3, seq) AS anchor_rate
  FROM priced_parsed WHERE company_name = 'meridian' AND ticket_size IS NOT NULL
  GROUP BY run_id, country_send, country_receive, ticket_size),
priced AS (
  SELECT p.seq, p.run_id, p.country_send, p.country_receive, p.company_name, p.ticket_size, p.timestamp,
    p.fx_rate_3, p.service_fee,
    round_even((p.ticket_size - p.service_fee) * p.fx_rate_3 * 10000, 0) / 10000 AS amount_receive,
    CASE WHEN p.company_name = 'meridian' THEN 0
         WHEN p.fx_rate_3 IS NULL THEN 0
         WHEN p.fx_rate_3 = 0 THEN NULL
         WHEN a.anchor_seq IS NULL THEN 0
         WHEN a.anchor_rate IS NULL THEN 0
         ELSE CAST(round_even(10000 * (a.anchor_rate / p.fx_rate_3 - 1), 0) AS BIGINT) END AS bps,
    CASE WHEN p.company_name = 'meridian' THEN 'anchor'
         WHEN p.fx_rate_3 IS NULL THEN 'no_rate'
         WHEN p.fx_rate_3 = 0 THEN 'zero_rate'
         WHEN a.anchor_seq IS NULL THEN 'no_anchor'
         WHEN a.anchor_rate IS NULL THEN 'no_anchor_rate'
         ELSE 'ok' END AS bps_status
  FROM priced_parsed p LEFT JOIN priced_anchor a
    ON p.run_id = a.run_id AND p.country_send = a.country_send AND p.country_receive = a.country_receive
   AND p.ticket_size = a.ticket_size)
