-- uses: timed_sessions
-- Every session with its cost, counted once, and its stored credit.
SELECT timed_sessions.*, coalesce(cost, 0) AS cost, coalesce(credit_rows, 0) AS credit_rows,
       coalesce(ihc, 0) AS ihc, coalesce(ihc_revenue, 0) AS ihc_revenue
FROM timed_sessions
LEFT JOIN session_costs USING (session_id)
LEFT JOIN (SELECT session_id, count(*) AS credit_rows, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
           FROM attribution_customer_journey LEFT JOIN conversions USING (conv_id) GROUP BY ALL) USING (session_id)
