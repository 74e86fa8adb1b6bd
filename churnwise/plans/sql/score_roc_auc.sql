WITH s AS (SELECT frustration_score AS score, churn_flag AS label FROM ({feature_table})),
pos AS (SELECT score FROM s WHERE label = 1), neg AS (SELECT score FROM s WHERE label <> 1),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n
      FROM s GROUP BY score),
cum AS (SELECT score, p, n, coalesce(sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT sum(p * (below + 0.5 * n)) / nullif(sum(p) * sum(n), 0) AS auc,
  sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives
FROM cum
