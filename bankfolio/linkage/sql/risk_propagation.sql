-- Ten iterations of averaging over ties; customers without ties keep their base.
WITH RECURSIVE scores AS (
    SELECT 0 AS iteration, customerId, linkToBVI::DOUBLE AS base, base AS score FROM summaries
    UNION ALL
    SELECT iteration + 1, customerId, base, (base + avg(tieScore)) / 2
    FROM (SELECT *, if(tie IS NULL, base, avg(score) OVER (PARTITION BY tie)) AS tieScore
          FROM scores LEFT JOIN ties USING (customerId) WHERE iteration < 10)
    GROUP BY iteration, customerId, base
)
SELECT customerId, score AS riskScore FROM scores WHERE iteration = 10
