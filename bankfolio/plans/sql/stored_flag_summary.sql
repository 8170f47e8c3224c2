-- The numbers of flagged and unflagged documents.
SELECT linkToBVI, count(*) AS documents FROM scored GROUP BY ALL
