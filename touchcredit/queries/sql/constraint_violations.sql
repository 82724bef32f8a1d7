-- uses: session_deliveries conversion_deliveries
WITH counts AS (
    SELECT 'session_feed' AS feed, count(*) AS deliveries,
           (SELECT count(*) FROM session_feed) - count(*) AS repeated_row,
           count(session_id) - count(DISTINCT session_id) AS repeated_key,
           count(event_date || event_time) - count(moment) AS bad_time,
           count(*) - count(COLUMNS(* EXCLUDE (delivery_id, arrived_at, moment, complete))) AS "null:\0"
    FROM session_deliveries
    UNION ALL BY NAME
    SELECT 'conversion_feed' AS feed, count(*) AS deliveries,
           (SELECT count(*) FROM conversion_feed) - count(*) AS repeated_row,
           count(conv_id) - count(DISTINCT conv_id) AS repeated_key,
           count(conv_date || conv_time) - count(moment) AS bad_time,
           count(*) - count(COLUMNS(* EXCLUDE (delivery_id, arrived_at, moment, complete))) AS "null:\0"
    FROM conversion_deliveries
    UNION ALL BY NAME
    SELECT 'cost_feed' AS feed, count(*) AS deliveries,
           (SELECT count(*) FROM cost_feed) - count(*) AS repeated_row,
           count(session_id) - count(DISTINCT session_id) AS repeated_key,
           count(*) - count(session_id) AS "null:session_id"
    FROM (SELECT DISTINCT * FROM cost_feed)
)
SELECT feed, rule, violations, deliveries
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (feed, deliveries)) INTO NAME rule VALUE violations)
