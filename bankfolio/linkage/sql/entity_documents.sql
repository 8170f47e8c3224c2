-- The rows of all customers whom chains of matches connect, merged under their smallest id.
WITH RECURSIVE reach AS (
    SELECT customerId, customerId AS reachedId FROM customer_ids
    UNION
    SELECT reach.customerId, otherId FROM reach JOIN matches ON matches.customerId = reachedId
),
members AS (SELECT customerId, min(reachedId) AS entityId FROM reach GROUP BY ALL),
entities AS (
    SELECT entityId, list(customerId ORDER BY customerId) AS customerIds,
           bool_or(customerId IN (FROM flagged)) AS linkToBVI
    FROM members GROUP BY ALL
),
names AS (
    SELECT entityId, forename, surname FROM customers JOIN members USING (customerId)
    GROUP BY entityId, forename, surname
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entityId ORDER BY count(*) DESC, forename NULLS LAST, surname NULLS LAST)
),
held AS (
    SELECT entityId, list({'accountId': accountId, 'balance': balance} ORDER BY accountId) AS held,
           sum(balance) AS total
    FROM (SELECT entityId, accountId, max(balance) AS balance
          FROM accounts JOIN members USING (customerId) WHERE accountId IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
homes AS (
    SELECT entityId, list({'address': address, 'number': number, 'road': road, 'city': city,
                           'country': country} ORDER BY address) AS homes
    FROM (SELECT DISTINCT entityId, address, number, road, city, country
          FROM addresses JOIN members USING (customerId) WHERE address IS NOT NULL)
    GROUP BY ALL
)
SELECT entityId, customerIds, forename, surname, coalesce(held.held, []) AS accounts,
       coalesce(total, 0)::BIGINT AS totalBalance, coalesce(homes.homes, []) AS address, linkToBVI
FROM entities JOIN names USING (entityId)
LEFT JOIN held USING (entityId) LEFT JOIN homes USING (entityId)
