-- The flagged documents.
SELECT * FROM scored WHERE linkToBVI
