SELECT 'session_sources' AS table_name, true AS present, count(*) AS row_count FROM session_sources
UNION ALL SELECT 'conversions', true, count(*) FROM conversions
UNION ALL SELECT 'session_costs', true, count(*) FROM session_costs
UNION ALL SELECT 'attribution_customer_journey', true, count(*) FROM attribution_customer_journey
UNION ALL SELECT 'channel_reporting', true, count(*) FROM channel_reporting
