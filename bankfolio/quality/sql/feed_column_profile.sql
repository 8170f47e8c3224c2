-- Gaps, cardinality, length and the most frequent value of the nine feed columns.
WITH names AS (
    SELECT 'customers' AS feed, unnest(['customerid', 'forename', 'surname']) AS columnName
    UNION ALL SELECT 'accounts', unnest(['customerid', 'accountid', 'balance'])
    UNION ALL SELECT 'addresses', unnest(['addressid', 'customerid', 'address'])
),
cells AS (
    SELECT *, count(cell) OVER (PARTITION BY feed, columnName, cell) AS frequency
    FROM (SELECT 'customers' AS feed, *
          FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR columnName IN (COLUMNS(*)))
          UNION ALL SELECT 'accounts', *
          FROM raw_accounts UNPIVOT INCLUDE NULLS (cell FOR columnName IN (COLUMNS(*)))
          UNION ALL SELECT 'addresses', *
          FROM raw_addresses UNPIVOT INCLUDE NULLS (cell FOR columnName IN (COLUMNS(*))))
)
SELECT feed, columnName, count(frequency) AS rowCount, rowCount - count(cell) AS nullCount,
       count(*) FILTER (trim(cell, ' ') = '') AS blankCount, count(DISTINCT cell) AS distinctCount,
       max(length(cell))::INTEGER AS maxLength,
       first(cell ORDER BY frequency DESC, cell) AS topValue,
       coalesce(max(frequency), 0) AS topCount
FROM names LEFT JOIN cells USING (feed, columnName)
GROUP BY feed, columnName
