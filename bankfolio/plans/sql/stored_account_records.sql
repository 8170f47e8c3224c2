-- Storing the typed account feed changes nothing in it.
SELECT * FROM accounts
