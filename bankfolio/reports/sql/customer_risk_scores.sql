-- Each customer's listed countries and the highest of their weights.
SELECT customerId,
       coalesce(list(country ORDER BY weight DESC, country) FILTER (weight IS NOT NULL), [])
           AS riskCountries,
       coalesce(max(weight), 0) AS riskScore
FROM customer_ids LEFT JOIN residences USING (customerId) LEFT JOIN risk_countries USING (country)
GROUP BY ALL
