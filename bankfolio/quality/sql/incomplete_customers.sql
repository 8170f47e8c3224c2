-- Customers without an account or without a well-formed address.
SELECT customerId, accountRows, addressRows, parsedAddresses
FROM summaries WHERE accountRows = 0 OR parsedAddresses = 0
