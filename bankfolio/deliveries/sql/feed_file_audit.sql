-- The status and line counts of every delivered file.
SELECT fileId, h.feed, h.status, count(lineText) AS dataLines,
       count(*) FILTER (broken) AS brokenLines,
       if(h.status = 'ok', count(*) FILTER (NOT broken AND len(fields) <> len(h.header)), NULL)
           AS raggedLines,
       h.firstCopyId
FROM file_headers h LEFT JOIN data_lines USING (fileId)
GROUP BY fileId, h.feed, h.status, h.firstCopyId
