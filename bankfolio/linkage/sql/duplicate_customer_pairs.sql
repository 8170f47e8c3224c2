-- Each pair of customers with nearly the same name at the same address.
SELECT customerId AS customerIdA, otherId AS customerIdB, distance, sharedAddresses
FROM matches WHERE customerId < otherId
