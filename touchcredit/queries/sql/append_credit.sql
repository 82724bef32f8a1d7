-- uses: elements
WITH checked AS (
    SELECT response_id, kept.ihc IS NOT NULL
           OR row_number() OVER (PARTITION BY conv_id, session_id ORDER BY response_id, position) > 1 AS clashes
    FROM elements LEFT JOIN attribution_customer_journey kept USING (conv_id, session_id)
)
SELECT response_id, CAST(count(clashes) AS INT) AS elements, CAST(count(*) FILTER (clashes) AS INT) AS conflicts,
       if(conflicts = 0, elements, 0) AS rows_appended
FROM decoded LEFT JOIN checked USING (response_id) WHERE outcome = 'usable' GROUP BY response_id
