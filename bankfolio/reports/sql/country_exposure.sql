-- Customers, account rows and money per standard country.
SELECT country, coalesce(weight, 0) AS weight, count(*) AS customers,
       sum(accountRows)::BIGINT AS accountRows, sum(totalBalance)::BIGINT AS totalBalance
FROM residences JOIN summaries USING (customerId) LEFT JOIN risk_countries USING (country)
GROUP BY ALL
