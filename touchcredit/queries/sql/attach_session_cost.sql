SELECT * FROM session_sources LEFT JOIN session_costs USING (session_id)
