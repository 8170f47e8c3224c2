-- Every address row parsed without its flat or suite, and with trimmed tokens.
SELECT addressid AS addressId, customerid AS customerId, address,
       try_cast(regexp_extract(tokens[1], '[0-9]+') AS INTEGER) AS number,
       nullif(rest[1], '') AS road, nullif(rest[2], '') AS city, nullif(rest[3], '') AS country
FROM (SELECT *,
             list_filter(
                 list_transform(string_split(address, ','), lambda t: trim(t, ' ')),
                 lambda t: NOT regexp_full_match(
                     t, '([Ff][Ll][Aa][Tt]|[Ss][Uu][Ii][Tt][Ee]) [0-9]+')
             ) AS tokens,
             if(regexp_matches(tokens[1], '^[0-9]') AND contains(tokens[1], ' '),
                [trim(tokens[1][strpos(tokens[1], ' '):], ' ')], []) || tokens[2:] AS rest
      FROM raw_addresses)
