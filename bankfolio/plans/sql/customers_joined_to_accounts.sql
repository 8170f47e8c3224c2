-- Customers left-joined to their accounts.
SELECT customers.*, accountId, balance FROM customers LEFT JOIN accounts USING (customerId)
