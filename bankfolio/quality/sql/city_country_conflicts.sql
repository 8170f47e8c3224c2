-- Each city's countries other than its most frequent one.
SELECT *, first(country) OVER by_rows AS usualCountry, first(addressRows) OVER by_rows AS usualRows
FROM (SELECT upper(trim(city, ' ')) AS city, country, count(*) AS addressRows
      FROM located GROUP BY ALL)
WHERE city <> ''
WINDOW by_rows AS (PARTITION BY city ORDER BY addressRows DESC, country)
QUALIFY country <> usualCountry
