-- Every document with its flag.
SELECT * FROM scored
