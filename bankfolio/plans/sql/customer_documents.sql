-- One document per distinct customer row.
SELECT * FROM document_rows
