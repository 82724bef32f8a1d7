-- uses: touches
SELECT length, count(*) AS conversions, sum(revenue) AS revenue, avg(channels) AS mean_channels,
       median(hours) AS median_hours, sum(count(*)) OVER (ORDER BY length) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT c.revenue, count(session_id) AS length, count(DISTINCT channel_name) AS channels,
             max(time_to_conv) AS hours
      FROM conversions c LEFT JOIN touches USING (conv_id) GROUP BY conv_id, c.revenue)
GROUP BY length
