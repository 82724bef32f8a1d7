-- Sessions with their day and time, each null where the text is not valid.
SELECT *, CASE WHEN regexp_full_match(event_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               THEN day + CAST(event_time AS TIME) END AS session_datetime
FROM (SELECT *, CASE WHEN regexp_full_match(event_date, '\d{4}-\d\d-\d\d') AND event_date >= '0001'
                     THEN TRY_CAST(event_date AS DATE) END AS day
      FROM session_sources)
