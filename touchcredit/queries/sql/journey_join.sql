-- uses: touches
SELECT conv_id, session_id, user_id, session_datetime, conv_datetime, time_to_conv FROM touches
