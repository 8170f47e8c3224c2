-- Every address row with four empty fields.
SELECT addressId, customerId, address,
       NULL::INTEGER AS number, NULL::TEXT AS road, NULL::TEXT AS city, NULL::TEXT AS country
FROM addresses
