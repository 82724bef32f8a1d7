-- uses: session_deliveries conversion_deliveries
SELECT c.delivery_id AS conversion_delivery_id, s.delivery_id AS session_delivery_id, conv_id, session_id, channel_name,
       date_diff('second', s.moment, c.moment) / 3600 AS time_to_conv
FROM conversion_deliveries c JOIN session_deliveries s USING (user_id)
WHERE c.complete AND c.arrived_at BETWEEN c.moment AND c.moment + INTERVAL 24 HOURS
  AND s.complete AND s.arrived_at BETWEEN s.moment AND s.moment + INTERVAL 24 HOURS
  AND c.moment BETWEEN s.moment AND s.moment + INTERVAL 24 HOURS
