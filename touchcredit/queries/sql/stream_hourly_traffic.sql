-- uses: session_deliveries
SELECT date_trunc('hour', moment) AS hour_start, channel_name, count(*) AS sessions,
       count(*) FILTER (impression_interaction <> 0) AS impressions,
       count(*) FILTER (holder_engagement <> 0) AS holders, count(*) FILTER (closer_engagement <> 0) AS closers
FROM (SELECT * FROM session_deliveries WHERE complete AND arrived_at BETWEEN moment AND moment + INTERVAL 24 HOURS
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY arrived_at, delivery_id) = 1)
GROUP BY ALL
