-- Count, total and average of each branch document's accounts.
SELECT b.documentId, b.customerId, count(e) AS numberAccounts,
       if(count(e.balance) = numberAccounts, coalesce(sum(e.balance), 0), NULL)::BIGINT
           AS totalBalance,
       if(numberAccounts = 0, 0, totalBalance::DOUBLE / numberAccounts) AS averageBalance
FROM branch b LEFT JOIN branch_accounts USING (documentId)
GROUP BY b.documentId, b.customerId
