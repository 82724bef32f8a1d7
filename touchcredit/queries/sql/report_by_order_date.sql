-- uses: timed_conversions
WITH ranked AS (
    SELECT conv_id, conv_day AS date, revenue,
           if(row_number() OVER (PARTITION BY user_id ORDER BY conv_datetime, conv_id) = 1, 'first', 'repeat')
               AS order_kind
    FROM timed_conversions WHERE conv_datetime IS NOT NULL
)
SELECT date, channel_name, order_kind, count(DISTINCT conv_id) AS conversions, sum(ihc) AS ihc,
       sum(ihc * revenue) AS ihc_revenue, CASE WHEN sum(ihc) > 0 THEN ihc_revenue / sum(ihc) END AS order_value
FROM ranked JOIN attribution_customer_journey USING (conv_id) JOIN session_sources USING (session_id)
GROUP BY date, channel_name, order_kind
