-- uses: elements
SELECT conv_id, session_id, ihc, response_id FROM elements
QUALIFY row_number() OVER (PARTITION BY conv_id, session_id ORDER BY response_id DESC, position DESC) = 1
UNION ALL
SELECT conv_id, session_id, ihc, NULL FROM attribution_customer_journey ANTI JOIN elements USING (conv_id)
