-- Address rows and distinct ids at four levels of detail.
SELECT ['road', 'city', 'country', 'all'][bit_count(grouping(country, city, road)) + 1] AS level,
       country, city, road, count(*) AS addressRows, count(DISTINCT customerId) AS customerIds
FROM (SELECT customerId, upper(trim(country, ' ')) AS country, upper(trim(city, ' ')) AS city,
             upper(trim(road, ' ')) AS road
      FROM addresses WHERE number IS NOT NULL)
GROUP BY ROLLUP (country, city, road)
