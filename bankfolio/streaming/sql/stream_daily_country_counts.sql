-- Reported addresses per day and standard country, and how many were logged late.
SELECT changed_at::DATE AS day, standardCountry AS country, count(*) AS changes,
       count(*) FILTER (logged_at > changed_at + INTERVAL 1 HOUR) AS lateChanges
FROM (SELECT DISTINCT * FROM address_updates) LEFT JOIN well_formed ON text = address
WHERE NOT deleted
GROUP BY ALL
