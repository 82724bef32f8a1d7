-- uses: elements
SELECT response_id, position, conv_id, session_id, ihc,
       row_number() OVER (PARTITION BY conv_id, session_id ORDER BY response_id DESC, position DESC) = 1 AS newest
FROM elements
