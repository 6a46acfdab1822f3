-- Exact ROC AUC of credit limit as a default score per gender group (ties count one half).
WITH s AS (
  SELECT nullif(gdr_cd, '\N') AS g, flag,
         CASE WHEN regexp_full_match(credit_limit, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(credit_limit AS DOUBLE) END AS score
  FROM (SELECT DISTINCT * FROM train_profiles) p
), c AS (
  SELECT g, score, count(*) FILTER (WHERE flag = 1) AS pos, count(*) FILTER (WHERE flag = 0) AS neg
  FROM s WHERE score IS NOT NULL AND flag IN (0, 1) GROUP BY g, score
), b AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY g ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM c
), a AS (
  SELECT g, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + 0.5 * neg)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
  FROM b GROUP BY g
)
SELECT g AS gdr_cd, positives, negatives, auc FROM a
