-- The data lines that do not load.
SELECT fileId, lineNumber, if(status = 'ok', 'broken_quotes', 'bad_header') AS reason, lineText
FROM data_lines WHERE status <> 'ok' OR broken
