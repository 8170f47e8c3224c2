-- One document per customer, in which the newest branch document wins every value.
WITH names AS (
    SELECT customerId, forename, surname,
           CASE count(documentId) OVER whole WHEN 0 THEN 'main'
                WHEN count(*) OVER whole THEN 'branch' ELSE 'both' END AS source
    FROM (FROM customers UNION ALL BY NAME FROM branch)
    WHERE customerId IS NOT NULL
    WINDOW whole AS (PARTITION BY customerId)
    QUALIFY 1 = row_number() OVER (whole ORDER BY documentId DESC, forename DESC, surname DESC)
),
kept_accounts AS (
    SELECT DISTINCT ON (customerId, accountId) customerId, accountId, balance
    FROM (SELECT documentId, customerId, e.accountId, e.balance FROM branch_accounts
          UNION ALL BY NAME FROM accounts)
    WHERE accountId IS NOT NULL
    ORDER BY documentId DESC, balance DESC
),
kept_addresses AS (
    SELECT DISTINCT ON (customerId, addressId) customerId, addressId, address
    FROM (SELECT documentId, customerId, e.addressId, e.address FROM branch_addresses
          UNION ALL BY NAME FROM addresses)
    WHERE addressId IS NOT NULL
    ORDER BY documentId DESC, address DESC
)
SELECT n.*,
       coalesce((SELECT list({'accountId': accountId, 'balance': balance} ORDER BY accountId)
                 FROM kept_accounts k WHERE k.customerId = n.customerId), []) AS accounts,
       coalesce((SELECT list({'addressId': addressId, 'address': k.address} ORDER BY addressId)
                 FROM kept_addresses k WHERE k.customerId = n.customerId), []) AS address
FROM names n
