-- Address rows by the outcome of parsing.
SELECT outcome, count(*) AS addressRows, count(*) / sum(count(*)) OVER () AS share,
       min(addressid) AS exampleId
FROM (SELECT addressid,
             CASE WHEN address IS NULL THEN 'missing'
                  WHEN len(tokens) < 4 THEN 'too_few_tokens'
                  WHEN NOT regexp_full_match(tokens[1], '[+-]?[0-9]+') THEN 'bad_number'
                  WHEN firstNumber IS NULL THEN 'number_out_of_range'
                  WHEN len(tokens) > 4 THEN 'extra_tokens' ELSE 'ok' END AS outcome
      FROM raw_addresses LEFT JOIN address_tokens ON text = address)
GROUP BY outcome
