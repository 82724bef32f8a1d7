-- uses: first_sessions timed_conversions
WITH holders AS (
    SELECT user_id, min(session_datetime) AS held_at FROM timed_sessions WHERE holder_engagement <> 0 GROUP BY user_id
), closers AS (
    SELECT user_id, min(session_datetime) AS closed_at FROM timed_sessions JOIN holders USING (user_id)
    WHERE closer_engagement <> 0 AND session_datetime >= held_at GROUP BY user_id
), buyers AS (
    SELECT user_id, min(conv_datetime) AS bought_at FROM timed_conversions JOIN closers USING (user_id)
    WHERE conv_datetime >= closed_at GROUP BY user_id
)
SELECT channel_name, count(*) AS users,
       count(held_at) AS held, count(closed_at) AS closed, count(bought_at) AS converted
FROM first_sessions LEFT JOIN holders USING (user_id) LEFT JOIN closers USING (user_id) LEFT JOIN buyers USING (user_id)
GROUP BY channel_name
