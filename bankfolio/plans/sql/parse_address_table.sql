-- Every address row with its four parsed fields.
SELECT * FROM addresses
