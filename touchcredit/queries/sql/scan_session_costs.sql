SELECT session_id, cost FROM session_costs
