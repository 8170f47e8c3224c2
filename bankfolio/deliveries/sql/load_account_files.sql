-- The unbroken data lines of usable account files, with numeric balances.
SELECT fileId, v[1] AS customerId, v[2] AS accountId, amount AS balance
FROM delivered LEFT JOIN balances ON text = v[3] WHERE feed = 'accounts'
