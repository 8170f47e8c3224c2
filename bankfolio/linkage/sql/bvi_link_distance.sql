-- Every customer with their distance from the flagged ones, if they can reach any.
SELECT * FROM customer_ids LEFT JOIN link_distances USING (customerId)
