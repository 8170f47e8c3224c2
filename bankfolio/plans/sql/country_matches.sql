-- Every address row's country, and whether it is the BVI.
SELECT addressId, country, text IS NOT NULL AS inBVI
FROM addresses LEFT JOIN bvi_texts ON text = address
