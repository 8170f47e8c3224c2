-- The branch documents with any fault.
WITH elements AS (
    SELECT documentId, 'account' AS kind, e IS NULL AS missing, e.customerId AS named,
           e.accountId AS id FROM branch_accounts
    UNION ALL
    SELECT documentId, 'address', e IS NULL, e.customerId, e.addressId FROM branch_addresses
)
SELECT documentId, customerId, count(*) FILTER (missing) AS nullElements,
       count(*) FILTER (NOT missing AND named IS DISTINCT FROM customerId) AS foreignElements,
       count(id) - count(DISTINCT kind || id) AS repeatedIds,
       greatest(count(customerId) OVER (PARTITION BY customerId) - 1, 0) AS otherDocuments
FROM branch LEFT JOIN elements USING (documentId)
GROUP BY documentId, customerId
QUALIFY customerId IS NULL OR nullElements + foreignElements + repeatedIds + otherDocuments > 0
