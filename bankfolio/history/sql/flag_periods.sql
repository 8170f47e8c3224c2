-- The flag worked out anew at each of a customer's address changes, and the spans between flips.
WITH moments AS (
    SELECT customerId, NULL::TIMESTAMP AS moment FROM customer_ids
    UNION SELECT customerId, changed_at FROM customer_ids JOIN address_updates USING (customerId)
),
in_force AS (
    SELECT m.customerId, moment, address, deleted
    FROM moments m
    JOIN (FROM raw_addresses UNION ALL BY NAME FROM address_updates) v
         ON v.customerid = m.customerId AND (changed_at IS NULL OR changed_at <= moment)
    QUALIFY 1 = rank() OVER (
        PARTITION BY m.customerId, moment, addressid ORDER BY changed_at DESC, change_id DESC)
),
flips AS (
    SELECT customerId, moment, count(text) FILTER (deleted IS NOT TRUE) > 0 AS linked
    FROM in_force LEFT JOIN bvi_texts ON text = address
    GROUP BY customerId, moment
    QUALIFY linked <> lag(linked, 1, false) OVER (
        PARTITION BY customerId ORDER BY moment NULLS FIRST)
)
SELECT customerId, moment AS flaggedFrom,
       lead(moment) OVER (PARTITION BY customerId ORDER BY moment NULLS FIRST) AS flaggedTo
FROM flips
QUALIFY linked
