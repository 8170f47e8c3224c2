-- The total balance of each rollup row.
SELECT customerId, forename, surname, totalBalance FROM rollup_rows
