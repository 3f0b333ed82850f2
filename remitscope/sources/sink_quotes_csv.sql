-- Written CSV snapshots read back equal the distinct input rows, empty strings and nulls kept apart.
SELECT DISTINCT seq, run_id, company_name, country_send, country_receive, ticket_size, timestamp, fx_rate_3, service_fee
FROM quote_snapshots
