WITH per_version AS (
  SELECT * FROM model_runs WHERE model_name IS NOT NULL AND version IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY model_name, version ORDER BY start_time DESC, run_id DESC) = 1
)
SELECT model_name, version,
  row_number() OVER (ORDER BY start_time, run_id)::INT AS release_order,
  run_name, start_time, auc, precision, recall, f1
FROM per_version
