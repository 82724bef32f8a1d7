-- uses: session_amounts
SELECT channel_name, day AS date, sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
FROM session_amounts WHERE day IS NOT NULL GROUP BY ALL
