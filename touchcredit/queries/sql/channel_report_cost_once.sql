-- uses: session_amounts
SELECT *, if(ihc > 0, cost / ihc, 'inf') AS cpo, if(cost > 0, ihc_revenue / cost, 0) AS roas
FROM (SELECT channel_name, event_date AS date, sum(cost) AS cost,
             sum(if(credit_rows > 1, cost * (credit_rows - 1), 0)) AS repeated_cost,
             sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
      FROM session_amounts GROUP BY ALL)
