-- uses: elements
SELECT CAST(received_at AS DATE) AS day, conv_id, count(*) AS elements,
       count(DISTINCT session_id) AS sessions, sum(ihc) AS ihc
FROM elements GROUP BY ALL
