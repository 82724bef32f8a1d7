-- uses: touches
WITH portions AS (
    SELECT conv_id, session_id, cost, cost / count(*) OVER (PARTITION BY session_id) AS portion
    FROM touches LEFT JOIN session_costs USING (session_id)
)
SELECT conv_id, revenue, count(session_id) AS touches, coalesce(sum(cost), 0) AS journey_cost,
       coalesce(sum(portion), 0) AS allocated_cost, if(allocated_cost > 0, revenue / allocated_cost, 0) AS roas
FROM conversions LEFT JOIN portions USING (conv_id) GROUP BY conv_id, revenue
