-- Every account row with its balance as text, as a number and as a status.
SELECT customerid AS customerId, accountid AS accountId,
       a.balance AS balanceText, amount AS balance,
       CASE WHEN amount IS NOT NULL THEN 'valid'
            WHEN regexp_full_match(coalesce(text, ''), '[ \t-\r]*') THEN 'missing'
            ELSE 'invalid' END AS status
FROM raw_accounts a LEFT JOIN balances ON text = a.balance
