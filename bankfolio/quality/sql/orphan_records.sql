-- The accounts and addresses of each id that is not a customer's.
SELECT customerId, count(*) FILTER (isAccount) AS accountRows,
       coalesce(sum(balance), 0)::BIGINT AS totalBalance,
       count(*) FILTER (NOT isAccount) AS addressRows,
       coalesce(bool_or(address IN (FROM bvi_texts)), false) AS linkToBVI,
       (SELECT c.customerId FROM customer_ids c WHERE c.customerId = upper(trim(r.customerId, ' ')))
           AS repairedId
FROM (SELECT *, true AS isAccount FROM accounts
      UNION ALL BY NAME SELECT *, false AS isAccount FROM addresses) r
ANTI JOIN customer_ids USING (customerId)
GROUP BY r.customerId
