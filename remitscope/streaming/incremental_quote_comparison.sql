-- However the quotes arrive, the streamed pricing ends equal to pricing the whole table once.
WITH {{priced_quotes}}
SELECT * FROM priced
