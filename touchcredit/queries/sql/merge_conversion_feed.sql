-- uses: merged_conversions
SELECT m.conv_id, m.user_id, m.conv_date, m.conv_time, m.revenue,
       (SELECT count(*) FROM conversion_deliveries d WHERE d.complete AND d.conv_id = m.conv_id) AS versions,
       c.revenue AS previous_revenue,
       NOT coalesce(m.user_id = c.user_id AND m.conv_date = c.conv_date AND m.conv_time = c.conv_time, false)
           AS needs_scoring
FROM merged_conversions m LEFT JOIN conversions c USING (conv_id)
