-- uses: touches
SELECT *, 1 + (record_number - 1) // 200 AS batch_id
FROM (SELECT *, row_number() OVER (ORDER BY conv_id, position) AS record_number FROM touches)
