-- Every customer's address count and flag after all changes.
SELECT c.customerId, count(a.customerId) AS numberAddresses, count(text) > 0 AS linkToBVI,
       (SELECT max(changed_at) FROM address_updates u WHERE u.customerid = c.customerId)
           AS lastChangedAt
FROM customer_ids c
LEFT JOIN updated_addresses a ON a.customerId = c.customerId
LEFT JOIN bvi_texts ON text = address
GROUP BY c.customerId
