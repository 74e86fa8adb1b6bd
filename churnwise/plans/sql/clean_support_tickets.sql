SELECT ticket_id, account_id, submitted_at,
       CASE WHEN regexp_full_match(trim(closed_at),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
            THEN TRY_CAST(trim(closed_at) AS TIMESTAMP) END AS closed_at,
       resolution_time_hours, priority, first_response_time_minutes,
       CASE WHEN regexp_full_match(trim(satisfaction_score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(satisfaction_score) AS DOUBLE) END AS satisfaction_score,
       escalation_flag
FROM support_tickets
