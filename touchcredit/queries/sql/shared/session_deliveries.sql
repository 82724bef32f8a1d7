-- Each delivery once, with its own time if valid, and whether it is free of nulls.
SELECT DISTINCT *,
       CASE WHEN regexp_full_match(event_date || ' ' || event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND event_date >= '0001' THEN TRY_CAST(event_date || ' ' || event_time AS TIMESTAMP) END AS moment,
       (session_id || user_id || event_date || event_time || channel_name
        || holder_engagement || closer_engagement || impression_interaction) IS NOT NULL AS complete
FROM session_feed
