WITH {feature_parts}
SELECT account_id, seats, is_trial, churn_flag, tenure_days, is_new_customer, is_established,
  plan_tier_encoded, industry_Cybersecurity, industry_DevTools, industry_EdTech, industry_FinTech,
  industry_HealthTech, referral_ads, referral_event, referral_organic, referral_other, referral_partner
FROM acc
