-- uses: touches
SELECT lookback_days, channel_name, count(*) AS touches, count(DISTINCT conv_id) AS conversions,
       sum(fraction) AS credit, sum(fraction * revenue) AS revenue
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY lookback_days, conv_id) AS fraction
      FROM (SELECT *, unnest([1, 7, 30, 90]) AS lookback_days FROM touches) WHERE time_to_conv <= 24 * lookback_days)
GROUP BY ALL
