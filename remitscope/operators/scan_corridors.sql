-- Corridor rows of the 'Corridor pair' sheet, values unchanged.
SELECT row_no, send_name, receive_name, ticket_1, ticket_2, ticket_3
FROM corridor_rows WHERE sheet = 'Corridor pair'
