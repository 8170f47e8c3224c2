-- Each distinct customer row with its parsed addresses.
SELECT customerId, forename, surname, address FROM document_rows
