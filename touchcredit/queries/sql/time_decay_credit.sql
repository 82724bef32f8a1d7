-- uses: touches
SELECT conv_id, session_id, if(share < 1e-12, 0, share) AS ihc, ihc * revenue AS ihc_revenue
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY conv_id) AS share
      FROM (SELECT *, pow(0.5, (time_to_conv - min(time_to_conv) OVER (PARTITION BY conv_id)) / 168) AS weight
            FROM touches))
