-- The smallest neighbour, and then tie, that is one hop nearer to the same flagged customer.
SELECT DISTINCT ON (here.customerId) here.*, there.customerId AS viaCustomerId, ours.tie AS viaTie
FROM link_distances here
JOIN ties ours ON ours.customerId = here.customerId
JOIN ties theirs ON theirs.tie = ours.tie
JOIN link_distances there ON there.customerId = theirs.customerId
WHERE there.hops = here.hops - 1 AND there.nearestFlaggedId = here.nearestFlaggedId
ORDER BY viaCustomerId, viaTie
