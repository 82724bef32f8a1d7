-- uses: touches
SELECT conv_id AS conversion_id, session_id, event_date || ' ' || event_time AS timestamp,
       channel_name AS channel_label, holder_engagement, closer_engagement,
       if(position = length, 1, 0) AS conversion, impression_interaction
FROM touches
