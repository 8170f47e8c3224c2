-- The scored documents, built anew from the updated feeds.
WITH typed AS (
    SELECT customerId, accountId, amount AS balance
    FROM updated_accounts a LEFT JOIN balances ON text = a.balance
),
parsed AS (
    SELECT addressId, customerId, address, number, road, city, country
    FROM updated_addresses LEFT JOIN well_formed ON text = address
),
rolled_up AS (
    SELECT c.*, coalesce(list(a ORDER BY accountId NULLS FIRST, balance NULLS FIRST)
                             FILTER (a.customerId IS NOT NULL), []) AS accounts
    FROM updated_customers c LEFT JOIN typed a ON a.customerId = c.customerId
    GROUP BY ALL
),
homes AS (
    SELECT customerId, list(p ORDER BY addressId NULLS FIRST, address NULLS FIRST) AS nested,
           bool_or(address IN (FROM bvi_texts)) AS linked
    FROM parsed p GROUP BY ALL
)
SELECT rolled_up.*, coalesce(nested, []) AS address, coalesce(linked, false) AS linkToBVI
FROM rolled_up LEFT JOIN homes USING (customerId)
