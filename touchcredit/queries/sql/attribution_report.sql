-- uses: model_credit
SELECT *, if(ihc > 0, cost / ihc, 'inf') AS cpo, if(cost > 0, ihc_revenue / cost, 0) AS roas
FROM (SELECT channel_name, event_date AS date, coalesce(sum(cost), 0) AS cost,
             coalesce(sum(ihc), 0) AS ihc, coalesce(sum(earned), 0) AS ihc_revenue
      FROM session_sources
      LEFT JOIN session_costs USING (session_id)
      LEFT JOIN (SELECT session_id, sum(ihc) AS ihc, sum(ihc * revenue) AS earned FROM model_credit GROUP BY ALL)
          USING (session_id)
      GROUP BY ALL)
