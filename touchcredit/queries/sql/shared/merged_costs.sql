SELECT * FROM (SELECT * FROM cost_feed WHERE session_id IS NOT NULL UNION ALL BY NAME SELECT * FROM session_costs)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY delivery_id DESC NULLS LAST) = 1
