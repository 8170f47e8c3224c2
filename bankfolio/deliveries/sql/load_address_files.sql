-- The unbroken data lines of usable address files, parsed.
SELECT fileId, v[1] AS addressId, v[2] AS customerId, v[3] AS address, number, road, city, country
FROM delivered LEFT JOIN well_formed ON text = v[3] WHERE feed = 'addresses'
