-- uses: timed_sessions timed_conversions
SELECT 'session' AS kind, session_id AS id, user_id, day, session_datetime AS happened_at, channel_name, cost AS amount
FROM timed_sessions LEFT JOIN session_costs USING (session_id)
UNION ALL
SELECT 'conversion', conv_id, user_id, conv_day, conv_datetime, NULL, revenue FROM timed_conversions
