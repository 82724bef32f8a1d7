-- uses: daily_amounts
SELECT a.channel_name, a.date, a.cost, CASE WHEN count(b.date) >= 7 THEN median(b.cost) END AS baseline,
       CASE WHEN baseline > 0 THEN a.cost / baseline END AS ratio,
       CASE WHEN round(ratio, 6) > 2 THEN 'high' WHEN round(ratio, 6) < 0.5 THEN 'low' ELSE 'none' END AS alert
FROM daily_amounts a LEFT JOIN daily_amounts b ON a.channel_name = b.channel_name AND a.date - b.date BETWEEN 1 AND 14
GROUP BY a.channel_name, a.date, a.cost
