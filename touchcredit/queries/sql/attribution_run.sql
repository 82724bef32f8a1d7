-- uses: touches
WITH credit AS (SELECT conv_id, session_id, CAST(position = length AS DOUBLE) AS ihc FROM touches)
SELECT *, if(ihc > 0, cost / ihc, 'inf') AS cpo, if(cost > 0, ihc_revenue / cost, 0) AS roas
FROM (SELECT channel_name, event_date AS date, coalesce(sum(cost), 0) AS cost,
             coalesce(sum(ihc), 0) AS ihc, coalesce(sum(ihc * revenue), 0) AS ihc_revenue
      FROM session_sources
      LEFT JOIN session_costs USING (session_id)
      LEFT JOIN credit USING (session_id)
      LEFT JOIN conversions USING (conv_id)
      GROUP BY ALL)
