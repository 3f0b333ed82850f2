-- Three grid rows per corridor row, one per ticket column, nulls and zeros kept.
SELECT row_no, send_name, receive_name, 'ticket size 1' AS ticket_type, ticket_1 AS ticket_size FROM corridor_rows
UNION ALL
SELECT row_no, send_name, receive_name, 'ticket size 2', ticket_2 FROM corridor_rows
UNION ALL
SELECT row_no, send_name, receive_name, 'ticket size 3', ticket_3 FROM corridor_rows
