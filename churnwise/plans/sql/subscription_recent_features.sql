WITH {feature_parts}
SELECT account_id, recent_has_upgrade, recent_has_downgrade, mrr_change_ratio, sub_velocity
FROM sub2
