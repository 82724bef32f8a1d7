-- uses: touches
WITH incomplete AS (SELECT conv_id FROM touches ANTI JOIN attribution_customer_journey USING (conv_id, session_id))
SELECT conv_id, session_id, CAST(position = length AS DOUBLE) AS ihc, true AS rescored
FROM touches SEMI JOIN incomplete USING (conv_id)
UNION ALL
SELECT conv_id, session_id, ihc, false FROM attribution_customer_journey ANTI JOIN incomplete USING (conv_id)
