-- The address keys of at least two customers.
SELECT addressKey, count(DISTINCT customerId) AS customers, count(*) AS addressRows,
       first(address ORDER BY frequency DESC, address) AS usualText
FROM (SELECT *, count(*) OVER (PARTITION BY address) AS frequency
      FROM keyed JOIN customer_ids USING (customerId))
GROUP BY addressKey
HAVING count(DISTINCT customerId) > 1
