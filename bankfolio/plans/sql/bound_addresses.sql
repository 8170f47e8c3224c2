-- The address feed under the documents' column names.
SELECT addressId, customerId, address FROM addresses
