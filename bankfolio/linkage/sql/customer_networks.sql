-- Ids spread along the links to larger ids, so a network's smallest reaches all of its members.
WITH RECURSIVE reach AS (
    SELECT customerId, customerId AS startId FROM customer_ids
    WHERE customerId NOT IN (SELECT customerId FROM links WHERE otherId < customerId)
    UNION
    SELECT otherId, startId FROM reach JOIN links USING (customerId) WHERE otherId > startId
)
SELECT customerId, networkId, count(*) OVER network AS networkSize,
       count(*) FILTER (linkToBVI) OVER network AS flaggedMembers
FROM (SELECT customerId, min(startId) AS networkId FROM reach GROUP BY ALL)
JOIN summaries USING (customerId)
WINDOW network AS (PARTITION BY networkId)
