-- uses: touches
SELECT CAST(row_number() OVER (ORDER BY touches DESC, user_id) AS INT) AS rank, user_id, sessions, conversions,
       touches, longest_journey, touches / sum(touches) OVER () AS touch_share
FROM (SELECT user_id, count(*) AS touches, max(length) AS longest_journey FROM touches GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS sessions FROM session_sources GROUP BY user_id) USING (user_id)
JOIN (SELECT user_id, count(*) AS conversions FROM conversions GROUP BY user_id) USING (user_id)
QUALIFY rank <= 100
