-- The nearest listed spelling of each unlisted country text.
WITH unlisted AS (
    SELECT upper(trim(country, ' ')) AS countryText, count(*) AS addressRows FROM addresses
    WHERE countryText <> '' AND countryText NOT IN (SELECT spelling FROM country_spellings)
    GROUP BY ALL
),
-- `levenshtein` counts bytes, so each pair is first respelt with one byte per character.
distances AS (
    SELECT *, list_transform([countryText, spelling], lambda t: array_to_string(
               [chr(strpos(spelling || countryText, c)::INTEGER) FOR c IN string_split(t, '')], ''
           )) AS respelt,
           levenshtein(respelt[1], respelt[2])::INTEGER AS distance
    FROM unlisted JOIN country_spellings ON abs(length(countryText) - length(spelling)) <= 2
)
SELECT DISTINCT ON (u.countryText) u.*, spelling, country, distance
FROM unlisted u LEFT JOIN distances d ON d.countryText = u.countryText AND distance <= 2
ORDER BY distance, spelling
