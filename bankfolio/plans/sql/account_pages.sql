-- Each holder's sorted accounts in pages of a thousand.
SELECT customerId, page, max(page) OVER (PARTITION BY customerId) AS pageCount,
       list({'accountId': accountId, 'balance': balance} ORDER BY place) AS accounts
FROM (SELECT *, row_number() OVER holder - 1 AS place, (place // 1000 + 1)::INTEGER AS page
      FROM accounts WHERE customerId IS NOT NULL
      WINDOW holder AS (
          PARTITION BY customerId ORDER BY accountId NULLS FIRST, balance NULLS FIRST))
GROUP BY customerId, page
