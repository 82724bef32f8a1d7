-- Orders with their day and time, each null where the text is not valid.
SELECT *, CASE WHEN regexp_full_match(conv_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               THEN conv_day + CAST(conv_time AS TIME) END AS conv_datetime
FROM (SELECT *, CASE WHEN regexp_full_match(conv_date, '\d{4}-\d\d-\d\d') AND conv_date >= '0001'
                     THEN TRY_CAST(conv_date AS DATE) END AS conv_day
      FROM conversions)
