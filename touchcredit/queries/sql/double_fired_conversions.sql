-- uses: timed_conversions
WITH gaps AS (
    SELECT *, row_number() OVER alike AS number,
           date_diff('second', lag(conv_datetime) OVER alike, conv_datetime) AS gap_seconds
    FROM timed_conversions WHERE conv_datetime IS NOT NULL
    WINDOW alike AS (PARTITION BY user_id, revenue ORDER BY conv_datetime, conv_id)
)
SELECT conv_id, user_id, revenue, gap_seconds,
       (SELECT arg_max(o.conv_id, o.number) FROM gaps o
        WHERE o.user_id = c.user_id AND o.revenue = c.revenue AND o.number < c.number
          AND coalesce(o.gap_seconds > 60, true)) AS original_conv_id,
       coalesce(revenue * (SELECT sum(ihc) FROM attribution_customer_journey a WHERE a.conv_id = c.conv_id), 0)
           AS credited_revenue
FROM gaps c WHERE gap_seconds <= 60
