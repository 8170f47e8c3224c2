-- Each customer with everyone whom a chain of matches reaches.
WITH RECURSIVE reach AS (
    SELECT customerId, customerId AS reachedId FROM customer_ids
    UNION
    SELECT reach.customerId, otherId FROM reach JOIN matches ON matches.customerId = reachedId
)
SELECT customerId, min(reachedId) AS entityId, count(*) AS entitySize,
       bool_or(reachedId IN (FROM flagged)) AS entityLinkToBVI
FROM reach GROUP BY ALL
