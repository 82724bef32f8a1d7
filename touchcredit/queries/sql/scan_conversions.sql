-- uses: timed_conversions
SELECT * EXCLUDE (conv_day, conv_datetime), conv_datetime AS happened_at, conv_day AS day FROM timed_conversions
