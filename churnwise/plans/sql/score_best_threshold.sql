WITH s AS (SELECT frustration_score AS score, churn_flag AS label FROM ({feature_table})),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY score),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
               (SELECT sum(pos) FROM c) AS all_pos FROM c),
pr AS (SELECT score AS threshold, coalesce(tp / nullif(tp + fp, 0), 0) AS p,
              coalesce(tp / nullif(all_pos, 0), 0) AS r FROM cum),
f AS (SELECT threshold, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1 FROM pr)
SELECT threshold, f1 FROM f ORDER BY f1 DESC, threshold ASC LIMIT 1
