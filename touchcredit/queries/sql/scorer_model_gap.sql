-- uses: model_credit
SELECT channel_name, count(*) AS touches, sum(m.ihc) AS model_ihc, sum(s.ihc) AS stored_ihc,
       sum(m.ihc * revenue) AS model_revenue, sum(s.ihc * revenue) AS stored_revenue,
       avg(abs(m.ihc - s.ihc)) AS mean_gap, max(abs(m.ihc - s.ihc)) AS max_gap
FROM model_credit m JOIN attribution_customer_journey s USING (conv_id, session_id) GROUP BY channel_name
