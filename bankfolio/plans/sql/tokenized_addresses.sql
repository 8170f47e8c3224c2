-- Every address row with its tokens.
SELECT addressId, customerId, address, tokens
FROM addresses LEFT JOIN address_tokens ON text = address
