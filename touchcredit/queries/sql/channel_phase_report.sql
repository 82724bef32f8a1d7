-- uses: redistributed
SELECT channel_name, phase, sum(share_before) AS credit_before, sum(share_after) AS credit_after,
       sum(share_before * revenue) AS revenue_before, sum(share_after * revenue) AS revenue_after
FROM redistributed GROUP BY ALL
