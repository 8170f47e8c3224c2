-- The customers whose set of rows in some feed differs after the changes.
WITH old AS (
    SELECT 'customers' AS feed, customerId, forename AS name, surname AS text FROM customers
    UNION SELECT 'accounts', customerid, accountid, balance FROM raw_accounts
    UNION SELECT 'addresses', customerid, addressid, address FROM raw_addresses
),
new AS (
    SELECT 'customers' AS feed, customerId, forename AS name, surname AS text FROM updated_customers
    UNION SELECT 'accounts', customerId, accountId, balance FROM updated_accounts
    UNION SELECT 'addresses', customerId, addressId, address FROM updated_addresses
),
differing AS (
    SELECT customerId, list(feed) AS feeds,
           coalesce(customerId IN (FROM customer_ids), false) AS wasListed,
           coalesce(customerId IN (SELECT customerId FROM updated_customers), false) AS isListed
    FROM ((FROM old EXCEPT FROM new) UNION (FROM new EXCEPT FROM old))
    GROUP BY customerId
)
SELECT customerId,
       CASE WHEN NOT wasListed THEN 'added'
            WHEN isListed THEN 'changed' ELSE 'removed' END AS status,
       'customers' IN feeds AS nameChanged, 'accounts' IN feeds AS accountsChanged,
       'addresses' IN feeds AS addressesChanged,
       if(wasListed, customerId IN (FROM flagged), NULL) AS flagBefore,
       if(isListed, EXISTS (FROM updated_addresses u JOIN bvi_texts ON text = address
                            WHERE u.customerId = differing.customerId), NULL) AS flagAfter
FROM differing WHERE wasListed OR isListed
