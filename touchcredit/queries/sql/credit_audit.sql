-- uses: touches
WITH compared AS (
    SELECT conv_id, count(position) AS touches, count(ihc) AS credit_rows,
           count(position) FILTER (ihc IS NULL) AS missing, count(ihc) FILTER (position IS NULL) AS stray,
           sum(ihc) AS ihc_sum, bool_or(known) AS known, min(ihc) AS lowest, max(ihc) AS highest
    FROM touches
    FULL JOIN attribution_customer_journey USING (conv_id, session_id)
    FULL JOIN (SELECT conv_id, true AS known FROM conversions) USING (conv_id)
    GROUP BY conv_id
)
SELECT conv_id, touches, credit_rows, missing, stray, ihc_sum, CASE
    WHEN known IS NULL THEN 'unknown_conversion'
    WHEN touches + credit_rows = 0 THEN 'no_journey'
    WHEN credit_rows = 0 THEN 'unscored'
    WHEN missing + stray > 0 THEN 'mismatched'
    WHEN lowest < 0 OR highest > 1 OR round(ihc_sum, 6) < 0.99 OR round(ihc_sum, 6) > 1.01 THEN 'bad_values'
    ELSE 'ok' END AS status
FROM compared
