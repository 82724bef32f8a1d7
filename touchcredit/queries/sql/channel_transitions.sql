-- uses: touches
SELECT a.channel_name AS from_channel, b.channel_name AS to_channel, count(*) AS transitions,
       count(DISTINCT a.conv_id) AS journeys, count(*) / sum(count(*)) OVER (PARTITION BY a.channel_name) AS share,
       avg(date_diff('second', a.session_datetime, b.session_datetime)) / 3600 AS mean_gap_hours
FROM touches a JOIN touches b ON a.conv_id = b.conv_id AND b.position = a.position + 1
GROUP BY a.channel_name, b.channel_name
