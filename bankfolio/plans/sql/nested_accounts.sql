-- Each distinct customer row with its accounts.
SELECT customerId, forename, surname, accounts FROM rollup_rows
