-- uses: merged_costs
SELECT channel_name, event_date AS date,
       count(*) FILTER (coalesce(a.cost, 0) <> coalesce(b.cost, 0)) AS changed_sessions,
       sum(coalesce(a.cost, 0)) AS cost_before, sum(coalesce(b.cost, 0)) AS cost_after
FROM session_sources LEFT JOIN session_costs a USING (session_id) LEFT JOIN merged_costs b USING (session_id)
GROUP BY ALL HAVING changed_sessions > 0
