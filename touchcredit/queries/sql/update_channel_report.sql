-- uses: fresh_report
SELECT * FROM fresh_report
UNION ALL
SELECT * FROM channel_reporting ANTI JOIN fresh_report USING (channel_name, date)
