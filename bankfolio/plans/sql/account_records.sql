-- The account feed with numeric balances.
SELECT * FROM accounts
