-- One row per element of a branch document.
SELECT documentId, 'account' AS kind, position, customerId, e.accountId AS recordId,
       e.balance AS balance, NULL::TEXT AS address
FROM branch_accounts WHERE e IS NOT NULL
UNION ALL
SELECT documentId, 'address', position, customerId, e.addressId, NULL, e.address
FROM branch_addresses WHERE e IS NOT NULL
