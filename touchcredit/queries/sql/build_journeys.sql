-- uses: touches
SELECT conv_id, user_id, conv_date, conv_time, revenue, session_id, channel_name, event_date, event_time,
       holder_engagement, closer_engagement, impression_interaction, cost,
       session_datetime, conv_datetime, time_to_conv, position
FROM touches LEFT JOIN session_costs USING (session_id)
