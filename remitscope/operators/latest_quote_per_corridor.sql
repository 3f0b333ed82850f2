-- Each provider's latest readable quote per corridor and ticket; ties to the higher seq.
WITH {{priced_quotes}}
SELECT company_name, country_send, country_receive, ticket_size,
  arg_max_null(seq, (timestamp, seq)) AS seq, max(timestamp) AS timestamp,
  arg_max_null(fx_rate_3, (timestamp, seq)) AS fx_rate_3, arg_max_null(service_fee, (timestamp, seq)) AS service_fee,
  arg_max_null(amount_receive, (timestamp, seq)) AS amount_receive
FROM priced WHERE fx_rate_3 IS NOT NULL AND ticket_size IS NOT NULL AND timestamp IS NOT NULL
GROUP BY company_name, country_send, country_receive, ticket_size
