-- Every address row with its first four tokens.
SELECT addressId, customerId, address, tokens[1] AS numberToken, tokens[2] AS roadToken,
       tokens[3] AS cityToken, tokens[4] AS countryToken
FROM addresses LEFT JOIN address_tokens ON text = address
