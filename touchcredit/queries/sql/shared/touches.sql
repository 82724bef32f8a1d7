-- uses: timed_sessions timed_conversions
SELECT *,
       date_diff('second', session_datetime, conv_datetime) / 3600 AS time_to_conv,
       row_number() OVER (PARTITION BY conv_id ORDER BY session_datetime, session_id) AS position,
       count(*) OVER (PARTITION BY conv_id) AS length
FROM timed_conversions JOIN timed_sessions USING (user_id)
WHERE session_datetime <= conv_datetime
