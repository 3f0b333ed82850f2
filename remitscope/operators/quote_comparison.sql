-- Every distinct quote parsed and priced against the first anchor quote of its key.
WITH {{priced_quotes}}
SELECT * FROM priced
