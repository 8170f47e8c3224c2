-- The countries of each branch document, and whether one is the BVI.
SELECT documentId, list_transform(address, lambda a: a.country) AS countries,
       documentId IN (SELECT documentId FROM branch_addresses JOIN bvi_texts ON text = e.address)
           AS linkToBVI
FROM parsed_branch
