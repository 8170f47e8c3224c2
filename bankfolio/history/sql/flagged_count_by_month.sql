-- The flagged customers worked out anew for the end of each month.
WITH months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS previous
    FROM (SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month FROM address_updates)
),
in_force AS (
    SELECT month, customerid AS customerId, address, deleted
    FROM months JOIN (FROM raw_addresses UNION ALL BY NAME FROM address_updates)
         ON coalesce(changed_at < month + INTERVAL 1 MONTH, true)
    QUALIFY 1 = rank() OVER (
        PARTITION BY month, customerid, addressid ORDER BY changed_at DESC, change_id DESC)
),
flags AS (
    SELECT month, customerId
    FROM in_force JOIN bvi_texts ON text = address JOIN customer_ids USING (customerId)
    WHERE deleted IS NOT TRUE
    UNION SELECT NULL, customerId FROM flagged
),
moves AS (
    SELECT m.month, customerId, bool_or(f.month IS NOT DISTINCT FROM m.month) AS isFlagged,
           bool_or(f.month IS NOT DISTINCT FROM previous) AS wasFlagged
    FROM months m JOIN flags f ON f.month = m.month OR f.month IS NOT DISTINCT FROM previous
    GROUP BY ALL
)
SELECT month, count(*) FILTER (isFlagged) AS flaggedCustomers,
       count(*) FILTER (NOT wasFlagged) AS gained, count(*) FILTER (NOT isFlagged) AS lost
FROM months LEFT JOIN moves USING (month) GROUP BY ALL
