-- Distinct quotes of receiving currency INR.
SELECT DISTINCT seq, run_id, country_send, company_name, ticket_size
FROM quote_snapshots WHERE country_receive = 'INR'
