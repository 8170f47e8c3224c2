-- Statistics and flag of each distinct customer row in the delivered files.
WITH listed AS (
    SELECT v[1] AS customerId, v[2] AS forename, v[3] AS surname, count(*) AS copies
    FROM delivered WHERE feed = 'customers' GROUP BY ALL
),
money AS (
    SELECT v[1] AS customerId, count(*) AS held, count(amount) AS valid, sum(amount) AS total
    FROM delivered LEFT JOIN balances ON text = v[3] WHERE feed = 'accounts' GROUP BY ALL
),
homes AS (
    SELECT v[2] AS customerId, count(*) AS places, count(text) AS inBvi
    FROM delivered LEFT JOIN bvi_texts ON text = v[3] WHERE feed = 'addresses' GROUP BY ALL
)
SELECT customerId, forename, surname, coalesce(held * copies, 0) AS numberAccounts,
       if(valid < held, NULL, coalesce(total * copies, 0))::BIGINT AS totalBalance,
       coalesce(places, 0) AS numberAddresses, coalesce(inBvi > 0, false) AS linkToBVI
FROM listed LEFT JOIN money USING (customerId) LEFT JOIN homes USING (customerId)
