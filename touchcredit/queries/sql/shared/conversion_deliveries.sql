-- Each delivery once, with its own time if valid, and whether it is free of nulls.
SELECT DISTINCT *,
       CASE WHEN regexp_full_match(conv_date || ' ' || conv_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND conv_date >= '0001' THEN TRY_CAST(conv_date || ' ' || conv_time AS TIMESTAMP) END AS moment,
       (conv_id || user_id || conv_date || conv_time || revenue) IS NOT NULL AS complete
FROM conversion_feed
