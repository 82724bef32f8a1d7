-- uses: daily_amounts
SELECT channel_name, date, cost, ihc, ihc_revenue,
       if(ihc > 0, cost / ihc, 'inf') AS cpo, if(cost > 0, ihc_revenue / cost, 0) AS roas,
       CASE WHEN cost_before > 0 THEN revenue_before / cost_before WHEN cost_before <= 0 THEN 0 END AS previous_roas
FROM (SELECT a.channel_name, a.date,
             sum(b.cost) FILTER (a.date - b.date < 7) AS cost,
             sum(b.ihc) FILTER (a.date - b.date < 7) AS ihc,
             sum(b.ihc_revenue) FILTER (a.date - b.date < 7) AS ihc_revenue,
             sum(b.cost) FILTER (a.date - b.date >= 7) AS cost_before,
             sum(b.ihc_revenue) FILTER (a.date - b.date >= 7) AS revenue_before
      FROM daily_amounts a JOIN daily_amounts b ON a.channel_name = b.channel_name AND a.date - b.date BETWEEN 0 AND 13
      GROUP BY ALL)
