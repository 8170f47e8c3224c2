-- Customers in both of two countries, and their share of those in either.
SELECT *, customers / (SELECT count(DISTINCT customerId) FROM residences
                       WHERE country IN (countryA, countryB)) AS overlap
FROM (SELECT a.country AS countryA, b.country AS countryB, count(*) AS customers
      FROM residences a JOIN residences b USING (customerId)
      WHERE a.country < b.country GROUP BY ALL)
