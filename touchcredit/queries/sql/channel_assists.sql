-- uses: touches
SELECT channel_name, count(*) AS journeys, count(*) FILTER (opens) AS started, count(*) FILTER (closes) AS ended,
       count(*) FILTER (assists) AS assisted, count(*) FILTER (fills) AS alone,
       sum(if(assists, revenue, 0)) AS assisted_revenue, sum(if(closes, revenue, 0)) AS ended_revenue,
       assisted / nullif(ended, 0) AS assist_ratio
FROM (SELECT conv_id, channel_name, revenue, bool_or(position = 1) AS opens, bool_or(position = length) AS closes,
             bool_or(position < length) AS assists, count(*) = max(length) AS fills
      FROM touches GROUP BY ALL)
GROUP BY channel_name
