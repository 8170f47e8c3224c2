-- The ten richest customers of each standard country.
SELECT country, (row_number() OVER richest)::INTEGER AS position, customerId, totalBalance
FROM residences JOIN summaries USING (customerId)
WINDOW richest AS (PARTITION BY country ORDER BY totalBalance DESC, customerId)
QUALIFY position <= 10
