-- Every customer row with a nested full name.
SELECT * FROM name_model
