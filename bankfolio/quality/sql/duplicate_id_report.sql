-- The ids that occur in several rows of their feed.
SELECT feed, recordId, count(*) AS rowCount, count(DISTINCT whole) AS versions,
       count(DISTINCT customerid) AS holders
FROM (SELECT 'customers' AS feed, customerid AS recordId, customerid,
             [customerid, forename, surname] AS whole FROM raw_customers
      UNION ALL
      SELECT 'accounts', accountid, customerid, [customerid, accountid, balance] FROM raw_accounts
      UNION ALL
      SELECT 'addresses', addressid, customerid, [addressid, customerid, address]
      FROM raw_addresses)
WHERE recordId IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
