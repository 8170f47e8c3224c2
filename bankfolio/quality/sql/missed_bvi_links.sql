-- Unflagged customers with an address in which some token spells the BVI.
SELECT customerId, count(DISTINCT address) AS mentions, min(address) AS exampleAddress
FROM (SELECT customerId, address, unnest(string_split(address, ',')) AS token FROM addresses)
JOIN country_spellings ON spelling = upper(trim(token, ' '))
JOIN summaries USING (customerId)
WHERE country = 'British Virgin Islands' AND NOT linkToBVI
GROUP BY ALL
