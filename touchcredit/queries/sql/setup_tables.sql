SELECT unnest([1, 2]) AS run, table_name, unnest([derived, false]) AS created, row_count, column_names
FROM (VALUES
    ('session_sources', false, (SELECT count(*) FROM session_sources),
     ['session_id', 'user_id', 'event_date', 'event_time', 'channel_name',
      'holder_engagement', 'closer_engagement', 'impression_interaction']),
    ('conversions', false, (SELECT count(*) FROM conversions),
     ['conv_id', 'user_id', 'conv_date', 'conv_time', 'revenue']),
    ('session_costs', false, (SELECT count(*) FROM session_costs), ['session_id', 'cost']),
    ('attribution_customer_journey', true, 0, ['conv_id', 'session_id', 'ihc']),
    ('channel_reporting', true, 0, ['channel_name', 'date', 'cost', 'ihc', 'ihc_revenue'])
) AS stored (table_name, derived, row_count, column_names)
