-- uses: merged_sessions merged_costs
SELECT channel_name, event_date AS date, count(*) AS sessions, count(cost) AS priced_sessions,
       coalesce(sum(cost), 0) AS cost
FROM merged_sessions s LEFT JOIN merged_costs c ON s.session_id = c.session_id AND c.delivery_id IS NOT NULL
WHERE s.delivery_id IS NOT NULL GROUP BY ALL
