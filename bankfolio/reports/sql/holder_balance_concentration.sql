-- Each holder's lower median, maximum, and the fewest rows that reach half of their credit.
SELECT customerId, count(*) AS validAccounts,
       list(balance ORDER BY balance)[(count(*) + 1) // 2] AS medianBalance,
       max(balance) AS maxBalance,
       coalesce(min(taken) FILTER (2 * reached >= credit AND credit > 0), 0) AS accountsForHalf
FROM (SELECT *, count(*) OVER largest AS taken, sum(balance) OVER largest AS reached,
             sum(greatest(balance, 0)) OVER (PARTITION BY customerId) AS credit
      FROM accounts WHERE customerId IS NOT NULL AND balance IS NOT NULL
      WINDOW largest AS (PARTITION BY customerId ORDER BY balance DESC ROWS UNBOUNDED PRECEDING))
GROUP BY customerId
