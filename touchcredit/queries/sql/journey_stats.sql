-- uses: batched_touches
SELECT count(DISTINCT conv_id) AS total_conversions, count(*) AS total_sessions,
       count(DISTINCT user_id) AS unique_users,
       total_sessions / nullif(total_conversions, 0) AS avg_sessions_per_journey,
       (SELECT coalesce(list(channel_name ORDER BY debut), [])
        FROM (SELECT channel_name, min(record_number) AS debut FROM batched_touches GROUP BY ALL)) AS channels,
       min(event_date) || ' to ' || max(event_date) AS date_range,
       coalesce(sum(revenue) FILTER (position = 1), 0) AS total_revenue,
       avg(revenue) FILTER (position = 1) AS avg_revenue_per_conversion
FROM batched_touches
