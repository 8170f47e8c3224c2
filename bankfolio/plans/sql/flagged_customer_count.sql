-- The number of flagged documents.
SELECT count(*) AS flaggedCustomers FROM scored WHERE linkToBVI
