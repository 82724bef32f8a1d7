-- uses: timed_sessions timed_conversions
WITH counts AS (
    SELECT 'session_sources' AS table_name, count(*) AS row_count,
           count(session_id) - count(DISTINCT session_id) AS repeated_key,
           count(event_date || event_time) - count(session_datetime) AS bad_time,
           count(*) - count(COLUMNS(* EXCLUDE (day, session_datetime))) AS "null:\0"
    FROM timed_sessions
    UNION ALL BY NAME
    SELECT 'conversions' AS table_name, count(*) AS row_count,
           count(conv_id) - count(DISTINCT conv_id) AS repeated_key,
           count(conv_date || conv_time) - count(conv_datetime) AS bad_time,
           count(*) - count(COLUMNS(* EXCLUDE (conv_day, conv_datetime))) AS "null:\0"
    FROM timed_conversions
    UNION ALL BY NAME
    SELECT 'session_costs' AS table_name, count(*) AS row_count,
           count(session_id) - count(DISTINCT session_id) AS repeated_key,
           count(*) - count(session_id) AS "null:session_id"
    FROM session_costs
    UNION ALL BY NAME
    SELECT 'attribution_customer_journey' AS table_name, count(*) AS row_count,
           count(*) - count(DISTINCT [conv_id, session_id]) AS repeated_key,
           count(*) - count(COLUMNS(*)) AS "null:\0"
    FROM attribution_customer_journey
    UNION ALL BY NAME
    SELECT 'channel_reporting' AS table_name, count(*) AS row_count,
           count(*) - count(DISTINCT [channel_name, date]) AS repeated_key,
           count(*) - count(COLUMNS(*)) AS "null:\0"
    FROM channel_reporting
)
SELECT table_name, rule, violations, row_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME rule VALUE violations)
