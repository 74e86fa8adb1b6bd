WITH s AS (SELECT frustration_score AS score, churn_flag AS label FROM ({feature_table})),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY score),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
               (SELECT sum(pos) FROM c) AS all_pos FROM c),
pr AS (SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
              coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(all_pos, 0), 0) AS recall
       FROM cum)
SELECT threshold, tp, fp, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM pr
