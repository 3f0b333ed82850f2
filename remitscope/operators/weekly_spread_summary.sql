-- Count, mean, lowest and highest spread of 'ok' quotes per run date, provider and corridor.
WITH {{priced_quotes}}
SELECT CAST(substr(run_id, 1, 10) AS DATE) AS run_date, company_name, country_send, country_receive,
  count(*) AS n, avg(CAST(bps AS DOUBLE)) AS mean_bps, min(bps) AS min_bps, max(bps) AS max_bps
FROM priced WHERE bps_status = 'ok'
GROUP BY 1, 2, 3, 4
