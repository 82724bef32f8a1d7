SELECT problem, missing_id, count(*) AS row_count, sum(amount) AS amount
FROM (SELECT 'cost_without_session' AS problem, session_id AS missing_id, cost AS amount
      FROM session_costs ANTI JOIN session_sources USING (session_id)
      UNION ALL
      SELECT 'credit_without_session', session_id, ihc
      FROM attribution_customer_journey ANTI JOIN session_sources USING (session_id)
      UNION ALL
      SELECT 'credit_without_conversion', conv_id, ihc
      FROM attribution_customer_journey ANTI JOIN conversions USING (conv_id)
      UNION ALL
      SELECT 'conversion_without_user', user_id, revenue FROM conversions ANTI JOIN session_sources USING (user_id))
GROUP BY ALL
