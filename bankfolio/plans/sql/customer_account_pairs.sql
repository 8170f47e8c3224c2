-- Each customer record beside each of their account records, or beside null.
SELECT * FROM account_pairs
