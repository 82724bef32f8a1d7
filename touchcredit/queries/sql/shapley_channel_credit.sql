-- uses: touches
SELECT channel_name, count(*) AS journeys, sum(1 / players) AS credit, sum(revenue / players) AS revenue
FROM (SELECT *, count(*) OVER (PARTITION BY conv_id) AS players
      FROM (SELECT DISTINCT conv_id, revenue, channel_name FROM touches))
GROUP BY channel_name
