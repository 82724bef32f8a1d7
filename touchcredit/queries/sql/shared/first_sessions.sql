-- uses: timed_sessions
SELECT * FROM timed_sessions WHERE session_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY session_datetime, session_id) = 1
