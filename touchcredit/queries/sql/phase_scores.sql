-- uses: shares
SELECT conv_id, session_id, position,
       sum(share_before) FILTER (phase = 'initializer') AS initializer,
       sum(share_before) FILTER (phase = 'holder') AS holder,
       sum(share_before) FILTER (phase = 'closer') AS closer
FROM shares GROUP BY ALL
