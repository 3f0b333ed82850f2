-- The routed provider's quotes copied under the placeholder anchor's name.
SELECT DISTINCT seq, run_id, country_send, country_receive, 'orbit_anchor' AS company_name,
  ticket_size, timestamp, fx_rate_3, service_fee
FROM quote_snapshots WHERE company_name = 'orbit'
