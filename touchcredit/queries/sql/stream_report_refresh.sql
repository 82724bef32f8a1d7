-- uses: elements
WITH credit AS (
    SELECT conv_id, session_id, ihc FROM elements
    QUALIFY row_number() OVER (PARTITION BY conv_id, session_id ORDER BY response_id DESC, position DESC) = 1
)
SELECT channel_name, event_date AS date, coalesce(sum(cost), 0) AS cost,
       coalesce(sum(ihc), 0) AS ihc, coalesce(sum(ihc * revenue), 0) AS ihc_revenue
FROM session_sources
LEFT JOIN session_costs USING (session_id)
LEFT JOIN credit USING (session_id)
LEFT JOIN conversions USING (conv_id)
GROUP BY ALL
