-- The provider delivering the most per run, corridor and ticket.  Each provider's lowest-seq
-- quote stands for it; a provider whose such quote has no amount is left out.
WITH {{priced_quotes}}
, firsts AS (
  SELECT * FROM (
    SELECT run_id, country_send, country_receive, ticket_size, company_name, arg_min_null(amount_receive, seq) AS amount
    FROM priced
    GROUP BY run_id, country_send, country_receive, ticket_size, company_name)
  WHERE amount IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, country_send, country_receive, ticket_size
                               ORDER BY amount DESC, company_name) AS r,
         count(*) OVER (PARTITION BY run_id, country_send, country_receive, ticket_size) AS n
  FROM firsts)
SELECT b.run_id, b.country_send, b.country_receive, b.ticket_size, b.company_name AS best_company,
  b.amount AS best_amount, b.n AS n_providers, b.amount - s.amount AS margin
FROM ranked b LEFT JOIN ranked s
  ON s.r = 2 AND b.run_id = s.run_id AND b.country_send = s.country_send
 AND b.country_receive = s.country_receive AND b.ticket_size = s.ticket_size
WHERE b.r = 1
