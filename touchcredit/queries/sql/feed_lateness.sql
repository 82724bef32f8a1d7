-- uses: session_deliveries conversion_deliveries
SELECT feed, days_late, count(*) AS deliveries, max(share) AS cumulative_share
FROM (SELECT feed, CAST(CAST(arrived_at AS DATE) - CAST(moment AS DATE) AS INT) AS days_late,
             cume_dist() OVER (PARTITION BY feed ORDER BY days_late) AS share
      FROM (SELECT 'session_feed' AS feed, arrived_at, moment FROM session_deliveries
            UNION ALL SELECT 'conversion_feed', arrived_at, moment FROM conversion_deliveries)
      WHERE moment IS NOT NULL)
GROUP BY ALL
