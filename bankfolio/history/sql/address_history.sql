-- Every version of each address record that held for some time.
WITH changes AS (
    SELECT *, lead(changed_at) OVER (
               PARTITION BY customerid, addressid ORDER BY changed_at, change_id) AS next_at
    FROM (SELECT DISTINCT * FROM address_updates)
)
SELECT customerid AS customerId, addressid AS addressId, change_id AS changeId, address,
       changed_at AS validFrom, next_at AS validTo
FROM changes WHERE NOT deleted AND changed_at IS DISTINCT FROM next_at
UNION ALL
SELECT customerid, addressid, NULL, r.address, NULL, min(changed_at)
FROM raw_addresses r LEFT JOIN changes USING (customerid, addressid)
WHERE customerid IS NOT NULL AND addressid IS NOT NULL
GROUP BY customerid, addressid, r.address
