-- Customers' accounts without a valid balance, and all malformed addresses.
SELECT 'rollup' AS job, accountid AS recordId, customerid AS customerId, balance AS rawValue
FROM raw_accounts LEFT JOIN balances ON text = balance
WHERE amount IS NULL AND customerid IN (FROM customer_ids)
UNION ALL
SELECT 'documents', addressId, customerId, address FROM addresses WHERE number IS NULL
