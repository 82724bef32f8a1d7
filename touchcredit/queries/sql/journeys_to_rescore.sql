-- uses: touches merged_sessions
WITH old AS (
    SELECT conv_id, session_id,
           [event_date, event_time, channel_name] AS labels,
           [holder_engagement, closer_engagement, impression_interaction] AS flags
    FROM touches
), new AS (
    SELECT conv_id, session_id,
           [event_date, event_time, channel_name] AS labels,
           [holder_engagement, closer_engagement, impression_interaction] AS flags
    FROM timed_conversions JOIN merged_sessions USING (user_id) WHERE moment <= conv_datetime
)
SELECT conv_id, count(old.flags) AS touches_before, count(new.flags) AS touches_after,
       count(*) FILTER (old.flags IS NULL) AS added, count(*) FILTER (new.flags IS NULL) AS removed,
       count(*) FILTER (old.flags <> new.flags OR old.labels <> new.labels) AS altered
FROM old FULL JOIN new USING (conv_id, session_id)
GROUP BY conv_id HAVING added + removed + altered > 0
