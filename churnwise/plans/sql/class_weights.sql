WITH ft AS ({feature_table}),
c AS (SELECT churn_flag, count(*) AS row_count FROM ft GROUP BY churn_flag),
t AS (SELECT sum(row_count) AS n, sum(row_count) FILTER (WHERE churn_flag = 0) AS neg,
             sum(row_count) FILTER (WHERE churn_flag = 1) AS pos FROM c)
SELECT churn_flag, row_count, n / (2.0 * row_count) AS balanced_weight,
  coalesce(neg, 0) / pos AS scale_pos_weight
FROM c, t
