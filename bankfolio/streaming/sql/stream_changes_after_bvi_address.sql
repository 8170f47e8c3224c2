-- Account changes up to 72 hours after the same customer's change to a BVI address.
SELECT DISTINCT r.change_id AS addressChangeId, a.change_id AS accountChangeId,
       r.customerid AS customerId, accountid AS accountId, a.deleted AS accountDeleted,
       (epoch_us(a.changed_at) - epoch_us(r.changed_at)) // 1000000 AS gapSeconds
FROM address_updates r JOIN bvi_texts ON text = address JOIN account_updates a USING (customerid)
WHERE NOT r.deleted AND a.changed_at BETWEEN r.changed_at AND r.changed_at + INTERVAL 72 HOUR
