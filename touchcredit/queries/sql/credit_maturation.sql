-- uses: timed_sessions timed_conversions
SELECT *, CASE WHEN sum(ihc) OVER channel > 0
               THEN sum(ihc) OVER (channel ORDER BY lag_days) / sum(ihc) OVER channel END AS matured_share
FROM (SELECT channel_name, CAST(conv_day - day AS INT) AS lag_days, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
      FROM attribution_customer_journey JOIN timed_sessions USING (session_id) JOIN timed_conversions USING (conv_id)
      WHERE session_datetime <= conv_datetime GROUP BY ALL)
WINDOW channel AS (PARTITION BY channel_name)
