-- Each corridor end's most similar official country: its code and score.
WITH {{country_match}}
SELECT row_no, send_iso2, send_score, receive_iso2, receive_score FROM resolved_rows
