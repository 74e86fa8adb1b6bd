WITH s AS (SELECT frustration_score AS score, churn_flag AS label FROM ({feature_table})),
k AS (SELECT count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn,
             count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn FROM s),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n
      FROM s GROUP BY score),
cum AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT sum(p * (below + 0.5 * n)) / nullif(sum(p) * sum(n), 0) AS auc FROM cum),
m AS (SELECT tp, fp, fn, tn, coalesce(tp / nullif(tp + fp, 0), 0) AS pr, coalesce(tp / nullif(tp + fn, 0), 0) AS re,
             coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS acc FROM k)
SELECT 0.5 AS threshold, tp, fp, fn, tn,
  round_even(pr * 10000, 0) / 10000 AS precision, round_even(re * 10000, 0) / 10000 AS recall,
  round_even(coalesce(2 * pr * re / nullif(pr + re, 0), 0) * 10000, 0) / 10000 AS f1,
  round_even(acc * 10000, 0) / 10000 AS accuracy,
  round_even(coalesce(a.auc, 0) * 10000, 0) / 10000 AS auc
FROM m, a
