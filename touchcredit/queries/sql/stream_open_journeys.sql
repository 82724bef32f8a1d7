-- uses: session_deliveries conversion_deliveries
WITH visits AS (
    SELECT * FROM session_deliveries WHERE complete AND moment IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY session_id)
), purchases AS (
    SELECT * FROM conversion_deliveries WHERE complete AND moment IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY conv_id)
)
SELECT user_id, count(*) AS open_sessions, first(channel_name ORDER BY moment, session_id) AS first_channel,
       last(channel_name ORDER BY moment, session_id) AS last_channel, max(moment) AS last_seen,
       bool_or(closer_engagement <> 0) AS closer_seen
FROM visits v WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = v.user_id AND p.moment >= v.moment)
GROUP BY user_id
