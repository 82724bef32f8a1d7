-- uses: touches
-- One row per touch and phase.
WITH weighed AS (
    SELECT conv_id, session_id, position, channel_name, revenue,
           if(impression_interaction <> 0, 1, 2) AS b,
           b * greatest(0, 4 - position) AS initializer,
           if(holder_engagement <> 0 OR bool_and(holder_engagement = 0) OVER (PARTITION BY conv_id), b, 0) AS holder,
           if(closer_engagement <> 0 OR position = length, b * position, 0) AS closer
    FROM touches
)
SELECT *, weight / sum(weight) OVER (PARTITION BY conv_id, phase) AS share_before,
       if(phase = 'closer', channel_name = 'SEO - Brand', channel_name IN ('Direct', 'Email_Newsletter')) AS donor
FROM weighed UNPIVOT (weight FOR phase IN (initializer, holder, closer))
