SELECT row_number() OVER (ORDER BY date, channel_name) AS position, *,
       if(ihc > 0, cost / ihc, 'inf') AS cpo, if(cost > 0, ihc_revenue / cost, 0) AS roas
FROM channel_reporting
