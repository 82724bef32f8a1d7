-- uses: merged_sessions
WITH merged AS (
    SELECT session_id, user_id, event_date, event_time, channel_name,
           holder_engagement, closer_engagement, impression_interaction
    FROM merged_sessions
)
SELECT merged.*,
       CASE WHEN earlier.session_id IS NULL THEN 'inserted'
            WHEN merged = earlier THEN 'kept' ELSE 'updated' END AS change
FROM merged LEFT JOIN session_sources earlier ON merged.session_id = earlier.session_id
