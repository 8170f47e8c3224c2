-- Account rows and money, weighted by how often each item counts them.
WITH listed AS (
    SELECT *, (SELECT count(*) FROM customers c WHERE c.customerId = a.customerId) AS k
    FROM accounts a
),
weighted AS (
    SELECT item, balance,
           CASE item WHEN 'feed' THEN k >= 0
                     WHEN 'null_holder' THEN k = 0 AND customerId IS NULL
                     WHEN 'unknown_holder' THEN k = 0 AND customerId IS NOT NULL
                     WHEN 'matched' THEN k > 0
                     WHEN 'multiplied' THEN greatest(k - 1, 0)
                     ELSE k END AS times
    FROM unnest(['feed', 'null_holder', 'unknown_holder', 'matched', 'multiplied', 'rollup'])
         items(item)
    LEFT JOIN listed ON true
)
SELECT item, coalesce(sum(times), 0)::BIGINT AS accountRows,
       coalesce(sum(times) FILTER (balance IS NULL), 0)::BIGINT AS invalidRows,
       coalesce(sum(times::HUGEINT * balance), 0)::BIGINT AS totalBalance
FROM weighted GROUP BY ALL
