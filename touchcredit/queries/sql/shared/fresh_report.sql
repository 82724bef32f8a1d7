-- The report from the stored credit. The join repeats a session's cost for each of its credit rows.
SELECT channel_name, event_date AS date, coalesce(sum(cost), 0) AS cost,
       coalesce(sum(ihc), 0) AS ihc, coalesce(sum(ihc * revenue), 0) AS ihc_revenue
FROM session_sources
LEFT JOIN session_costs USING (session_id)
LEFT JOIN attribution_customer_journey USING (session_id)
LEFT JOIN conversions USING (conv_id)
GROUP BY ALL
