-- The number of accounts in each rollup row.
SELECT customerId, forename, surname, numberAccounts FROM rollup_rows
