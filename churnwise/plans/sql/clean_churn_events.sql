SELECT * FROM churn_events
