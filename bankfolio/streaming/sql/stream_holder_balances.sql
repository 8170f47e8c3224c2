-- Account statistics, after all changes, of the holders that a change names.
SELECT h.customerId, count(a.customerId) AS numberAccounts,
       if(count(amount) = numberAccounts, coalesce(sum(amount), 0), NULL)::BIGINT AS totalBalance,
       if(numberAccounts = 0, 0, totalBalance::DOUBLE / numberAccounts) AS averageBalance
FROM (SELECT DISTINCT customerid AS customerId FROM account_updates) h
LEFT JOIN updated_accounts a ON a.customerId = h.customerId
LEFT JOIN balances ON text = balance
GROUP BY h.customerId
