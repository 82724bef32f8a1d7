-- uses: session_amounts
SELECT session_id, channel_name, event_date, credit_rows, cost, ihc, ihc_revenue FROM session_amounts
