-- Files and lines per feed, counting each content once.
SELECT feed, count(*) AS filesSeen, count(*) FILTER (loaded) AS filesLoaded,
       count(*) FILTER (fileId = firstCopyId AND NOT loaded) AS filesRejected,
       coalesce(sum(whole) FILTER (loaded), 0)::BIGINT AS rowsLoaded,
       coalesce(sum(cut) FILTER (loaded), 0)::BIGINT AS linesBroken
FROM (SELECT *, fileId = firstCopyId AND status = 'ok' AS loaded FROM file_headers)
LEFT JOIN (SELECT fileId, count(*) FILTER (NOT broken) AS whole, count(*) FILTER (broken) AS cut
           FROM data_lines GROUP BY ALL) USING (fileId)
GROUP BY ALL
