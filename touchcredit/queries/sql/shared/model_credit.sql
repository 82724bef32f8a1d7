-- uses: redistributed
SELECT conv_id, session_id, channel_name, revenue, avg(share_after) AS ihc FROM redistributed GROUP BY ALL
