-- Whether each branch document has an address in the Pellamy Isles.
SELECT documentId, customerId,
       documentId IN (SELECT documentId FROM branch_addresses JOIN well_formed ON text = e.address
                      WHERE foldedCountry = 'pellamy isles') AS linked
FROM branch
