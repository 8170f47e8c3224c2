-- The account table after all changes.
SELECT customerId, accountId, amount AS balance, changeId
FROM updated_accounts a LEFT JOIN balances ON text = a.balance
