-- Requestable ticket slots: neither null, NaN nor zero.
WITH s AS (
  SELECT row_no, 1 AS slot, ticket_1 AS ticket_size FROM corridor_rows
  UNION ALL SELECT row_no, 2, ticket_2 FROM corridor_rows
  UNION ALL SELECT row_no, 3, ticket_3 FROM corridor_rows)
SELECT row_no, slot, ticket_size FROM s
WHERE ticket_size IS NOT NULL AND NOT isnan(ticket_size) AND ticket_size <> 0
