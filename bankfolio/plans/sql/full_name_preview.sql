-- The first twenty rows of the name model.
SELECT * FROM name_model
ORDER BY customerId NULLS LAST, forename NULLS LAST, surname NULLS LAST
LIMIT 20
