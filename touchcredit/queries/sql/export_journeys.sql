-- uses: touches
SELECT row_number() OVER (ORDER BY conv_id, position) AS file_position,
       conv_id, session_id, position, user_id, channel_name, session_datetime, revenue, cost, time_to_conv
FROM touches LEFT JOIN session_costs USING (session_id)
