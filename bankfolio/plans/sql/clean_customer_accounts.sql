-- The rollup of each id's most frequent name and each account's largest valid balance.
WITH names AS (
    SELECT customerId, forename, surname FROM customers WHERE customerId IS NOT NULL
    GROUP BY customerId, forename, surname
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customerId ORDER BY count(*) DESC, forename NULLS LAST, surname NULLS LAST)
),
survivors AS (
    SELECT customerId, accountId, max(balance) AS balance
    FROM accounts WHERE accountId IS NOT NULL AND balance IS NOT NULL GROUP BY ALL
)
SELECT n.*, coalesce(list(s ORDER BY accountId) FILTER (accountId IS NOT NULL), []) AS accounts,
       count(accountId) AS numberAccounts, coalesce(sum(balance), 0)::BIGINT AS totalBalance,
       if(numberAccounts = 0, 0, totalBalance::DOUBLE / numberAccounts) AS averageBalance
FROM names n LEFT JOIN survivors s ON s.customerId = n.customerId
GROUP BY n.customerId, forename, surname
