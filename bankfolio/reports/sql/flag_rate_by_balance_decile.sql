-- The flag rate in each tenth of the customers by total balance.
SELECT decile, count(*) AS customers, min(totalBalance) AS minTotal, max(totalBalance) AS maxTotal,
       count(*) FILTER (linkToBVI) AS flaggedCustomers, flaggedCustomers / count(*) AS flagRate
FROM (SELECT *, (10 * (row_number() OVER (ORDER BY totalBalance, customerId) - 1)
                 // count(*) OVER () + 1)::INTEGER AS decile
      FROM summaries)
GROUP BY decile
