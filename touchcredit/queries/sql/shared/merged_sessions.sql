-- uses: session_deliveries timed_sessions
SELECT * FROM (SELECT * FROM session_deliveries WHERE complete
               UNION ALL BY NAME SELECT *, session_datetime AS moment FROM timed_sessions)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY delivery_id DESC NULLS LAST) = 1
