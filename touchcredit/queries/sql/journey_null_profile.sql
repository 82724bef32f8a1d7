-- uses: session_deliveries conversion_deliveries
WITH counts AS (
    SELECT count(*) AS touches, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (SELECT conv_id, user_id, session_id, channel_name,
                 holder_engagement, closer_engagement, impression_interaction
          FROM conversion_deliveries c JOIN session_deliveries s USING (user_id) WHERE s.moment <= c.moment)
)
SELECT column_name, null_count, touches
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (touches)) INTO NAME column_name VALUE null_count)
