-- uses: touches
SELECT *, CASE WHEN sum(cost) OVER channel > 0 THEN cost / sum(cost) OVER channel END AS cost_share
FROM (SELECT channel_name, CASE
                 WHEN session_datetime IS NULL THEN 'bad_time'
                 WHEN session_id IN (SELECT session_id FROM touches) THEN 'in_journey'
                 WHEN user_id IN (SELECT user_id FROM timed_conversions WHERE conv_datetime IS NOT NULL)
                     THEN 'after_last_order'
                 ELSE 'never_ordered' END AS outcome,
             count(*) AS sessions, count(DISTINCT user_id) AS users, coalesce(sum(cost), 0) AS cost
      FROM timed_sessions LEFT JOIN session_costs USING (session_id) GROUP BY channel_name, outcome)
WINDOW channel AS (PARTITION BY channel_name)
