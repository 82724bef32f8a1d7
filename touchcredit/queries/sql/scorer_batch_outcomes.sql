-- uses: decoded
SELECT batch_id, count(*) AS attempts, count(*) FILTER (outcome <> 'usable') AS failures,
       min(response_id) FILTER (outcome = 'usable') AS first_usable_id,
       CASE WHEN first_usable_id IS NULL THEN 'resend'
            WHEN first_usable_id = min(response_id) THEN 'first_try' ELSE 'retried' END AS status,
       max(received_at) AS last_received_at
FROM decoded GROUP BY batch_id
