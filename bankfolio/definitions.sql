-- Terms that the SQL statements of the jobs share. DuckDB evaluates only those that are used.
WITH
customers AS (SELECT customerid AS customerId, forename, surname FROM raw_customers),
customer_ids AS (SELECT DISTINCT customerId FROM customers WHERE customerId IS NOT NULL),

-- Delivered files, taken apart into lines and named fields.
file_lines AS (
    SELECT fileId, lineNumber::INTEGER AS lineNumber, lineText,
           lineNumber = min(lineNumber) OVER (PARTITION BY fileId) AS isHeader,
           NOT regexp_full_match(lineText || ',', '(("([^"]|"")*"|[^",]*),)+') AS broken,
           list_transform(
               regexp_extract_all(lineText || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
           ) AS fields
    FROM (SELECT file_id AS fileId, unnest(lines) AS lineText,
                 generate_subscripts(lines, 1) AS lineNumber
          FROM (SELECT file_id,
                       regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                           AS lines
                FROM feed_files))
    WHERE lineText <> ''
),
file_headers AS (
    SELECT file_id AS fileId, feed,
           list_transform(fields, lambda f: lower(f)) AS header,
           CASE feed WHEN 'customers' THEN ['customerid', 'forename', 'surname']
                     WHEN 'accounts' THEN ['customerid', 'accountid', 'balance']
                     WHEN 'addresses' THEN ['addressid', 'customerid', 'address'] END AS required,
           CASE WHEN lineText IS NULL THEN 'empty'
                WHEN list_transform(required, lambda r: len(list_filter(header, lambda h: h = r)))
                     = [1, 1, 1] AND NOT broken THEN 'ok'
                ELSE 'bad_header' END AS status,
           min(file_id) OVER (PARTITION BY feed, content) AS firstCopyId
    FROM feed_files LEFT JOIN file_lines ON file_lines.fileId = file_id AND isHeader
),
data_lines AS (FROM file_lines JOIN file_headers USING (fileId) WHERE NOT isHeader),
delivered AS (
    SELECT fileId, feed, list_transform(required, lambda r: fields[list_position(header, r)]) AS v
    FROM data_lines WHERE status = 'ok' AND NOT broken
),

-- Every balance and address text in any table, with its meaning.
balances AS (
    SELECT text,
           if(regexp_full_match(text, '[ \t-\r]*[+-]?[0-9]+[ \t-\r]*'),
              try_cast(regexp_extract(text, '[+-]?[0-9]+') AS BIGINT), NULL) AS amount
    FROM (SELECT balance AS text FROM raw_accounts
          UNION SELECT balance FROM account_updates
          UNION SELECT v[3] FROM delivered WHERE feed = 'accounts')
),
address_tokens AS (
    SELECT text, regexp_replace(text, '(, )+$', '') AS kept,
           if(kept = '', [], string_split(kept, ', ')) AS tokens,
           if(regexp_full_match(tokens[1], '[+-]?[0-9]+'), try_cast(tokens[1] AS INTEGER), NULL)
               AS firstNumber
    FROM (SELECT address AS text FROM raw_addresses
          UNION SELECT address FROM address_updates
          UNION SELECT unnest(address).address FROM branch_documents
          UNION SELECT v[3] FROM delivered WHERE feed = 'addresses')
),
well_formed AS (
    SELECT text, firstNumber AS number, tokens[2] AS road, tokens[3] AS city, tokens[4] AS country,
           lower(translate(tokens[4], 'İıſ', 'iis')) AS foldedCountry,
           s.country AS standardCountry
    FROM address_tokens LEFT JOIN country_spellings s ON spelling = upper(trim(tokens[4], ' '))
    WHERE firstNumber IS NOT NULL AND len(tokens) >= 4
),
bvi_texts AS (SELECT text FROM well_formed WHERE foldedCountry = 'british virgin islands'),

-- The raw feeds, typed and parsed.
accounts AS (
    SELECT customerid AS customerId, accountid AS accountId, amount AS balance
    FROM raw_accounts a LEFT JOIN balances ON text = a.balance
),
addresses AS (
    SELECT addressid AS addressId, customerid AS customerId, address, number, road, city, country
    FROM raw_addresses LEFT JOIN well_formed ON text = address
),
located AS (
    SELECT customerid AS customerId, city, standardCountry AS country
    FROM raw_addresses JOIN well_formed ON text = address WHERE standardCountry IS NOT NULL
),
residences AS (
    SELECT DISTINCT customerId, country FROM located JOIN customer_ids USING (customerId)
),
keyed AS (
    SELECT customerid AS customerId, address, upper(translate(address, ' ,', '')) AS addressKey
    FROM raw_addresses WHERE regexp_matches(address, '[0-9]')
),
summaries AS (
    SELECT customerId,
           coalesce(accountRows, 0) AS accountRows, coalesce(total, 0)::BIGINT AS totalBalance,
           coalesce(addressRows, 0) AS addressRows, coalesce(parsed, 0) AS parsedAddresses,
           coalesce(linked, false) AS linkToBVI
    FROM customer_ids
    LEFT JOIN (SELECT customerId, count(*) AS accountRows, sum(balance) AS total
               FROM accounts GROUP BY ALL) USING (customerId)
    LEFT JOIN (SELECT customerId, count(*) AS addressRows, count(number) AS parsed,
                      bool_or(address IN (FROM bvi_texts)) AS linked
               FROM addresses GROUP BY ALL) USING (customerId)
),
flagged AS (SELECT customerId FROM summaries WHERE linkToBVI),

-- The stages of the document build.
rollup_rows AS (
    SELECT c.*,
           coalesce(list(a ORDER BY accountId NULLS FIRST, balance NULLS FIRST)
                        FILTER (a.customerId IS NOT NULL), []) AS accounts,
           count(a.customerId) AS numberAccounts,
           if(count(balance) = numberAccounts, coalesce(sum(balance), 0), NULL)::BIGINT
               AS totalBalance,
           if(numberAccounts = 0, 0, totalBalance::DOUBLE / numberAccounts) AS averageBalance
    FROM customers c LEFT JOIN accounts a ON a.customerId = c.customerId
    GROUP BY c.customerId, forename, surname
),
rollup_and_addresses AS (
    SELECT rollup_rows.*, coalesce(nested, []) AS address
    FROM rollup_rows
    LEFT JOIN (SELECT customerId,
                      list(a ORDER BY addressId NULLS FIRST, address NULLS FIRST) AS nested
               FROM addresses a GROUP BY ALL) USING (customerId)
),
document_rows AS (
    SELECT customerId, forename, surname, accounts, address FROM rollup_and_addresses
),
scored AS (SELECT *, coalesce(customerId IN (FROM flagged), false) AS linkToBVI FROM document_rows),
name_model AS (SELECT *, {'firstName': forename, 'surname': surname} AS fullname FROM customers),
account_pairs AS (
    SELECT c AS customer, if(a.customerId IS NULL, NULL, a) AS account
    FROM customers c LEFT JOIN accounts a ON a.customerId = c.customerId
),

-- Branch documents, whole and element by element.
branch AS (
    SELECT document_id AS documentId, customerid AS customerId, forename, surname,
           list_transform(accounts, lambda e: if(e IS NULL, NULL, {
               'customerId': e.customerid, 'accountId': e.accountid, 'balance': e.balance
           })) AS accounts,
           list_transform(address, lambda e: if(e IS NULL, NULL, {
               'addressId': e.addressid, 'customerId': e.customerid, 'address': e.address
           })) AS address
    FROM branch_documents
),
branch_accounts AS (
    SELECT documentId, customerId, (generate_subscripts(accounts, 1) - 1)::INTEGER AS position,
           unnest(accounts) AS e
    FROM branch
),
branch_addresses AS (
    SELECT documentId, customerId, (generate_subscripts(address, 1) - 1)::INTEGER AS position,
           unnest(address) AS e
    FROM branch
),
parsed_branch AS (
    SELECT branch.* REPLACE (if(len(branch.address) = 0, [], parsed) AS address)
    FROM branch
    LEFT JOIN (SELECT documentId,
                      list(if(e IS NULL, NULL, struct_insert(
                               e, number := number, road := road, city := city, country := country))
                           ORDER BY position) AS parsed
               FROM branch_addresses LEFT JOIN well_formed ON text = e.address
               GROUP BY ALL) USING (documentId)
),

-- The raw feeds with their change logs applied.
updated_customers AS (
    SELECT * FROM customers ANTI JOIN customer_updates USING (customerId)
    UNION ALL
    SELECT customerid, forename, surname FROM customer_updates
    QUALIFY NOT deleted AND 1 = row_number() OVER (
        PARTITION BY customerid ORDER BY changed_at DESC, change_id DESC)
),
updated_accounts AS (
    SELECT customerid AS customerId, accountid AS accountId, balance, NULL::BIGINT AS changeId
    FROM raw_accounts ANTI JOIN account_updates USING (customerid, accountid)
    UNION ALL
    SELECT customerid, accountid, balance, change_id FROM account_updates
    QUALIFY NOT deleted AND 1 = row_number() OVER (
        PARTITION BY customerid, accountid ORDER BY changed_at DESC, change_id DESC)
),
updated_addresses AS (
    SELECT addressid AS addressId, customerid AS customerId, address
    FROM raw_addresses ANTI JOIN address_updates USING (customerid, addressid)
    UNION ALL
    SELECT addressid, customerid, address FROM address_updates
    QUALIFY NOT deleted AND 1 = row_number() OVER (
        PARTITION BY customerid, addressid ORDER BY changed_at DESC, change_id DESC)
),

-- Links between customers, pair by pair.
ties AS (
    FROM (SELECT customerId, 'account:' || accountId AS tie FROM accounts
          UNION SELECT customerId, 'address:' || addressKey FROM keyed)
    SEMI JOIN customer_ids USING (customerId)
    WHERE tie IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY tie) > 1
),
links AS (
    SELECT DISTINCT a.customerId, b.customerId AS otherId FROM ties a JOIN ties b USING (tie)
),
link_distances AS (
    WITH RECURSIVE reach(customerId, hops, nearestFlaggedId) USING KEY (customerId) AS (
        SELECT customerId, 0, customerId FROM flagged
        UNION ALL
        SELECT otherId, min(hops) + 1, min(nearestFlaggedId)
        FROM reach JOIN links USING (customerId)
        WHERE otherId NOT IN (SELECT customerId FROM recurring.reach)
        GROUP BY otherId
    )
    FROM reach
),
residents AS (
    SELECT DISTINCT customerId, addressKey,
           upper(trim(forename, ' ') || ' ' || trim(surname, ' ')) AS name
    FROM customers JOIN keyed USING (customerId)
    WHERE trim(forename, ' ') <> '' AND trim(surname, ' ') <> ''
),
-- `levenshtein` counts bytes. In code points, two texts are within one edit if they are equal
-- before and after some place at which each has one character or none.
resident_cuts AS (
    SELECT *, name[:place] AS head, name[place + 1 + width:] AS tail
    FROM (SELECT *, unnest(generate_series(0, length(name))) AS place FROM residents),
         (VALUES (0), (1)) widths(width)
),
matches AS (
    SELECT a.customerId, b.customerId AS otherId, min((a.name <> b.name)::INTEGER) AS distance,
           count(DISTINCT addressKey) AS sharedAddresses
    FROM resident_cuts a JOIN resident_cuts b USING (addressKey, head, tail)
    GROUP BY ALL
)
