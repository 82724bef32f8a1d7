-- uses: fresh_report
SELECT * FROM fresh_report
