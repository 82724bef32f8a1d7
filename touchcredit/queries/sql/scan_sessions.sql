-- uses: timed_sessions
SELECT * EXCLUDE (day, session_datetime), session_datetime AS happened_at, day FROM timed_sessions
