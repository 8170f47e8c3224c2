-- Flagged customers with their distinct BVI address texts.
SELECT customerId, forename, surname,
       list_sort(list(DISTINCT text) FILTER (text IS NOT NULL)) AS bviAddresses,
       count(*) FILTER (text IS NULL) AS otherAddresses
FROM (SELECT DISTINCT * FROM customers)
JOIN addresses USING (customerId)
LEFT JOIN bvi_texts ON text = address
GROUP BY ALL
HAVING count(text) > 0
