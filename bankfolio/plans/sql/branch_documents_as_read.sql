-- Branch documents under the documents' field names.
SELECT * FROM branch
