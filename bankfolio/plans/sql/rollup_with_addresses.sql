-- Each whole rollup row with its parsed addresses.
SELECT * FROM rollup_and_addresses
