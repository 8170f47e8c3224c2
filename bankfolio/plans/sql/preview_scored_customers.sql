-- The first thousand scored documents, with array lengths.
SELECT (row_number() OVER (ORDER BY customerId NULLS LAST, forename NULLS LAST, surname NULLS LAST))
           ::INTEGER AS position,
       customerId, forename, surname,
       len(accounts) AS numberAccounts, len(address) AS numberAddresses, linkToBVI
FROM scored
QUALIFY position <= 1000
