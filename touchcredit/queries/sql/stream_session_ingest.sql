-- uses: session_deliveries
SELECT delivery_id, session_id, channel_name,
       CASE WHEN NOT complete THEN 'null_field' WHEN moment IS NULL THEN 'bad_time' ELSE 'clean' END AS outcome,
       [name FOR name IN ['session_id', 'user_id', 'event_date', 'event_time', 'channel_name',
                          'holder_engagement', 'closer_engagement', 'impression_interaction']
        IF json_extract_string(to_json(delivery), name) IS NULL] AS null_columns,
       CASE WHEN complete THEN moment END AS session_datetime
FROM session_deliveries delivery
