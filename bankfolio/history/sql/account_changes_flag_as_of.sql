-- Whether the holder had a BVI address that no change up to that moment had replaced.
SELECT DISTINCT change_id AS changeId, customerid AS customerId, accountid AS accountId,
       changed_at AS changedAt,
       EXISTS (
           FROM (FROM raw_addresses UNION ALL BY NAME FROM address_updates WHERE NOT deleted) v
           JOIN bvi_texts ON text = v.address
           WHERE v.customerid = c.customerid AND coalesce(v.changed_at <= c.changed_at, true)
             AND NOT EXISTS (
                 FROM address_updates u
                 WHERE u.customerid = v.customerid AND u.addressid = v.addressid
                   AND u.changed_at <= c.changed_at
                   AND (v.change_id IS NULL
                        OR (u.changed_at, u.change_id) > (v.changed_at, v.change_id)))
       ) AS linkToBVI
FROM account_updates c
