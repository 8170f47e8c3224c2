-- The unbroken data lines of usable customer files.
SELECT fileId, v[1] AS customerId, v[2] AS forename, v[3] AS surname
FROM delivered WHERE feed = 'customers'
