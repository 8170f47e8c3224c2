-- Every listed country against every reviewed customer.
WITH reviewed AS (
    SELECT customerId, suspicious, customerId IN (FROM flagged) AS linkToBVI
    FROM customer_ids JOIN review_labels USING (customerId)
),
judged AS (
    SELECT listed.country, suspicious, linkToBVI,
           EXISTS (FROM addresses JOIN well_formed ON text = address
                   WHERE addresses.customerId = reviewed.customerId
                     AND foldedCountry = lower(translate(listed.country, 'İıſ', 'iis'))) AS caught
    FROM (SELECT DISTINCT country FROM country_spellings) listed LEFT JOIN reviewed ON true
)
SELECT country,
       count(*) FILTER (caught AND suspicious) AS truePositives,
       count(*) FILTER (caught AND NOT suspicious) AS falsePositives,
       count(*) FILTER (NOT caught AND suspicious) AS falseNegatives,
       count(*) FILTER (NOT caught AND NOT suspicious) AS trueNegatives,
       truePositives / nullif(truePositives + falsePositives, 0) AS flagPrecision,
       truePositives / nullif(truePositives + falseNegatives, 0) AS flagRecall,
       count(*) FILTER (caught AND suspicious AND NOT linkToBVI) AS addedCatches
FROM judged GROUP BY country
