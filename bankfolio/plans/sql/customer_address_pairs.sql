-- Each customer record beside each of their parsed addresses, or beside null.
SELECT c AS customer, if(a.customerId IS NULL, NULL, a) AS address
FROM customers c LEFT JOIN addresses a ON a.customerId = c.customerId
