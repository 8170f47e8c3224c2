-- Every address row with its country as written and by its standard name.
SELECT addressid AS addressId, customerid AS customerId, w.country AS countryText,
       standardCountry AS country,
       CASE WHEN text IS NULL THEN 'malformed'
            WHEN standardCountry IS NULL THEN 'unknown' ELSE 'known' END AS status
FROM raw_addresses LEFT JOIN well_formed w ON text = address
