-- uses: daily_amounts
SELECT channel_name, count(*) AS days, exp(regr_intercept(ln(ihc_revenue), ln(cost))) AS scale,
       regr_slope(ln(ihc_revenue), ln(cost)) AS elasticity,
       CASE WHEN min(ihc_revenue) < max(ihc_revenue) THEN regr_r2(ln(ihc_revenue), ln(cost)) END AS r_squared
FROM daily_amounts WHERE round(cost, 6) > 0 AND round(ihc_revenue, 6) > 0
GROUP BY channel_name HAVING count(*) >= 10 AND min(cost) < max(cost)
