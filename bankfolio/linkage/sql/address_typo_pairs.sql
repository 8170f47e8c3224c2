-- Address keys with equal digits that are also equal before and after one place.
WITH counted AS (SELECT addressKey AS text, count(*) AS uses FROM keyed GROUP BY ALL),
cuts AS (
    SELECT text, uses, regexp_replace(text, '[^0-9]', '', 'g') AS digits,
           text[:place] AS head, text[place + 1 + width:] AS tail
    FROM (SELECT *, unnest(generate_series(0, length(text))) AS place FROM counted),
         (VALUES (0), (1)) widths(width)
)
SELECT DISTINCT a.text AS keyA, b.text AS keyB, a.uses AS rowsA, b.uses AS rowsB
FROM cuts a JOIN cuts b USING (digits, head, tail)
WHERE a.text < b.text
