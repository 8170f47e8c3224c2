-- The number of documents with each pair of array lengths.
SELECT len(accounts) AS numberAccounts, len(address) AS numberAddresses, count(*) AS documents
FROM document_rows GROUP BY ALL
