SELECT conv_id, session_id, ihc, revenue, coalesce(ihc * revenue, 0) AS ihc_revenue
FROM attribution_customer_journey LEFT JOIN conversions USING (conv_id)
