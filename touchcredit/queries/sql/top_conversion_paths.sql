-- uses: touches
WITH steps AS (
    SELECT * FROM touches
    QUALIFY channel_name IS DISTINCT FROM lag(channel_name) OVER (PARTITION BY conv_id ORDER BY position)
), paths AS (
    SELECT path, count(*) AS journeys, sum(revenue) AS revenue,
           avg(length) AS mean_touches, min(conv_id) AS first_conv_id
    FROM (SELECT conv_id, revenue, length, list(channel_name ORDER BY position) AS path FROM steps GROUP BY ALL)
    GROUP BY path
)
SELECT CAST(row_number() OVER (ORDER BY journeys DESC, len(path), first_conv_id) AS INT) AS rank, *
FROM paths QUALIFY rank <= 100
