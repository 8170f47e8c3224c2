-- The balances of each branch document.
SELECT documentId, list_transform(accounts, lambda a: a.balance) AS balances FROM branch
