-- Each branch document's addresses, parsed in place.
SELECT documentId, customerId, address FROM parsed_branch
