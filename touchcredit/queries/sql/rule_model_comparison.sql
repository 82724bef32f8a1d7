-- uses: touches
WITH fractions AS (
    SELECT channel_name, revenue,
           CAST(position = 1 AS DOUBLE) AS first_touch,
           CAST(position = length AS DOUBLE) AS last_touch,
           CAST(position = coalesce(max(position) FILTER (channel_name <> 'Direct') OVER (PARTITION BY conv_id), length)
                AS DOUBLE) AS last_non_direct,
           1 / length AS linear,
           CASE WHEN length <= 2 THEN 1 / length WHEN position IN (1, length) THEN 0.4 ELSE 0.2 / (length - 2) END
               AS position_based
    FROM touches
)
SELECT model, channel_name, sum(fraction) AS credit, sum(fraction * revenue) AS revenue
FROM fractions UNPIVOT (fraction FOR model IN (first_touch, last_touch, last_non_direct, linear, position_based))
GROUP BY ALL
