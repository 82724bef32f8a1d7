-- uses: elements
-- The stored credit, and the first answered value of every pair that it lacks.
SELECT * FROM attribution_customer_journey
UNION ALL
SELECT conv_id, session_id, ihc FROM elements ANTI JOIN attribution_customer_journey USING (conv_id, session_id)
QUALIFY row_number() OVER (PARTITION BY conv_id, session_id ORDER BY response_id, position) = 1
