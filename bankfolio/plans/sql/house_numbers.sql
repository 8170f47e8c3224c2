-- Every address row's first token, and that token as a 32-bit integer.
SELECT addressId, tokens[1] AS numberToken, firstNumber AS number
FROM addresses LEFT JOIN address_tokens ON text = address
