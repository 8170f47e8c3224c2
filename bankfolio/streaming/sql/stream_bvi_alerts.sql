-- Customers' changes to a BVI address, each once.
SELECT DISTINCT change_id AS changeId, s.customerId, addressid AS addressId, address,
       changed_at AS changedAt, linkToBVI AS alreadyLinked
FROM address_updates JOIN bvi_texts ON text = address JOIN summaries s USING (customerId)
WHERE NOT deleted
