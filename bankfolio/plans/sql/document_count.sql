-- The number of documents.
SELECT count(*) AS documents FROM document_rows
