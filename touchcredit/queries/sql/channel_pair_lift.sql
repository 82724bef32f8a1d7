-- uses: touches
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY channel_name) AS own
    FROM (SELECT DISTINCT conv_id, revenue, channel_name FROM touches)
)
SELECT a.channel_name AS channel_a, b.channel_name AS channel_b, count(*) AS journeys, sum(a.revenue) AS revenue,
       count(*) * (SELECT count(DISTINCT conv_id) FROM members) / max(a.own * b.own) AS lift
FROM members a JOIN members b ON a.conv_id = b.conv_id AND a.channel_name < b.channel_name
GROUP BY a.channel_name, b.channel_name
