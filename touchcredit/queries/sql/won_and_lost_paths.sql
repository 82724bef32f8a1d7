-- uses: touches
WITH winners AS (
    SELECT session_id, conv_id, time_to_conv FROM touches
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY conv_datetime, conv_id) = 1
)
SELECT session_id, user_id, channel_name, conv_id,
       row_number() OVER (PARTITION BY user_id, conv_id ORDER BY session_datetime, session_id) AS position,
       count(*) OVER (PARTITION BY user_id, conv_id) AS path_length, time_to_conv
FROM timed_sessions LEFT JOIN winners USING (session_id) WHERE session_datetime IS NOT NULL
