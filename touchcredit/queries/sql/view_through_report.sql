-- uses: session_amounts
WITH rescaled AS (
    SELECT channel_name, ihc / sum(ihc) OVER (PARTITION BY conv_id) AS share
    FROM attribution_customer_journey JOIN session_sources USING (session_id)
    WHERE impression_interaction = 0 AND ihc > 0
)
SELECT channel_name,
       sum(if(impression_interaction <> 0, cost, 0)) AS view_cost,
       sum(if(impression_interaction = 0, cost, 0)) AS click_cost,
       sum(if(impression_interaction <> 0, ihc, 0)) AS view_ihc,
       sum(if(impression_interaction = 0, ihc, 0)) AS click_ihc,
       (SELECT coalesce(sum(share), 0) FROM rescaled r WHERE r.channel_name = s.channel_name) AS click_only_ihc
FROM session_amounts s GROUP BY channel_name
