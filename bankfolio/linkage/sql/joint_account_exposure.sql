-- Unflagged customers beside every flagged holder of each of their accounts.
SELECT customerId, count(DISTINCT accountId) AS sharedAccounts,
       count(DISTINCT partnerId) AS flaggedPartners, min(partnerId) AS firstPartnerId
FROM accounts JOIN summaries USING (customerId)
JOIN (SELECT customerId AS partnerId, accountId FROM accounts JOIN flagged USING (customerId))
     USING (accountId)
WHERE NOT linkToBVI
GROUP BY ALL
