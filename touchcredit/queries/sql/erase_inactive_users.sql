WITH active AS (
    SELECT user_id
    FROM (SELECT user_id, event_date AS day FROM session_sources UNION SELECT user_id, conv_date FROM conversions)
    WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d') AND TRY_CAST(day AS DATE) >= DATE '2024-02-01'
), lost_sessions AS (
    SELECT session_id FROM session_sources ANTI JOIN active USING (user_id)
), lost_conversions AS (
    SELECT conv_id FROM conversions ANTI JOIN active USING (user_id)
), marked AS (
    SELECT 'session_sources' AS table_name, session_id IN (FROM lost_sessions) AS deleted, NULL AS amount
    FROM session_sources
    UNION ALL SELECT 'conversions', conv_id IN (FROM lost_conversions), revenue FROM conversions
    UNION ALL SELECT 'session_costs', session_id IN (FROM lost_sessions), cost FROM session_costs
    UNION ALL
    SELECT 'attribution_customer_journey', session_id IN (FROM lost_sessions) OR conv_id IN (FROM lost_conversions), ihc
    FROM attribution_customer_journey
)
SELECT table_name, count(*) FILTER (deleted) AS rows_deleted, count(*) FILTER (NOT deleted) AS rows_kept,
       if(table_name = 'session_sources', NULL, coalesce(sum(amount) FILTER (NOT deleted), 0)) AS amount_kept
FROM (SELECT unnest(['session_sources', 'conversions', 'session_costs', 'attribution_customer_journey']) AS table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
