-- uses: session_amounts
WITH periods AS (
    SELECT *, unnest(['week', 'month', 'all']) AS grain,
           coalesce(unnest([strftime(date_trunc('week', day), '%Y-%m-%d'), strftime(day, '%Y-%m'), 'all']), 'unknown')
               AS period
    FROM session_amounts
)
SELECT *, if(ihc > 0, cost / ihc, 'inf') AS cpo, if(cost > 0, ihc_revenue / cost, 0) AS roas
FROM (SELECT grain, period, coalesce(channel_name, 'all') AS channel_name, grouping(channel_name) = 1 AS is_total,
             count(*) AS sessions, count(DISTINCT user_id) AS users,
             sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
      FROM periods GROUP BY grain, period, ROLLUP (channel_name))
