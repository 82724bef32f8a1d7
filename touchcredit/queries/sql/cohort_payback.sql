-- uses: first_sessions timed_conversions
WITH members AS (
    SELECT user_id, session_datetime AS joined, channel_name, CAST(date_trunc('week', day) AS DATE) AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week, channel_name) AS cohort_users
    FROM first_sessions
), activity AS (
    SELECT user_id, session_datetime AS moment, cost FROM timed_sessions LEFT JOIN session_costs USING (session_id)
    UNION ALL BY NAME SELECT user_id, conv_datetime AS moment, revenue FROM timed_conversions
), ages AS (
    SELECT cohort_week, channel_name,
           CAST((CAST(date_trunc('week', moment) AS DATE) - cohort_week) / 7 AS INT) AS age_weeks,
           cohort_users, count(DISTINCT user_id) FILTER (revenue IS NOT NULL) AS buyers,
           coalesce(sum(cost), 0) AS cost, coalesce(sum(revenue), 0) AS revenue
    FROM members JOIN activity USING (user_id) WHERE moment >= joined GROUP BY ALL
)
SELECT * EXCLUDE (cost, revenue),
       sum(cost) OVER so_far AS cumulative_cost, sum(revenue) OVER so_far AS cumulative_revenue,
       CASE WHEN cumulative_cost > 0 THEN cumulative_revenue / cumulative_cost END AS payback
FROM ages WINDOW so_far AS (PARTITION BY cohort_week, channel_name ORDER BY age_weeks)
