-- uses: touches
WITH scored AS (
    SELECT conv_id, sum(if(user_id IS NULL, 0, ihc)) AS reported, sum(if(user_id IS NULL, ihc, 0)) AS lost
    FROM attribution_customer_journey LEFT JOIN session_sources USING (session_id) GROUP BY conv_id
)
SELECT conv_date, count(*) AS conversions, sum(revenue) AS revenue,
       sum(if(reported IS NOT NULL, revenue, 0)) AS scored_revenue,
       sum(if(reported IS NULL AND length IS NOT NULL, revenue, 0)) AS unscored_revenue,
       sum(if(reported IS NULL AND length IS NULL, revenue, 0)) AS no_journey_revenue,
       coalesce(sum(reported * revenue), 0) AS reported_revenue, coalesce(sum(lost * revenue), 0) AS lost_revenue
FROM conversions
LEFT JOIN scored USING (conv_id)
LEFT JOIN (SELECT DISTINCT conv_id, length FROM touches) USING (conv_id)
GROUP BY conv_date
