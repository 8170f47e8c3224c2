-- Whole branch documents with parsed addresses.
SELECT * FROM parsed_branch
