-- Distinct quotes with all seven raw values present (sentinels count as present).
SELECT DISTINCT seq, run_id, company_name, fx_rate_3, service_fee FROM quote_snapshots
WHERE country_send IS NOT NULL AND country_receive IS NOT NULL AND company_name IS NOT NULL
  AND ticket_size IS NOT NULL AND timestamp IS NOT NULL AND fx_rate_3 IS NOT NULL AND service_fee IS NOT NULL
