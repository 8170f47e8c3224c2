-- Sum, mean, lower median and maximum of customers' totals, by flag.
SELECT linkToBVI, count(*) AS customers, sum(total)::BIGINT AS totalBalance,
       sum(total)::DOUBLE / count(*) AS meanTotal,
       list(total ORDER BY total)[(count(*) + 1) // 2] AS medianTotal, max(total) AS maxTotal
FROM (SELECT linkToBVI, totalBalance AS total FROM summaries)
GROUP BY linkToBVI
