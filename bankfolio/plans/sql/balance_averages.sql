-- The average balance of each rollup row.
SELECT customerId, forename, surname, averageBalance FROM rollup_rows
