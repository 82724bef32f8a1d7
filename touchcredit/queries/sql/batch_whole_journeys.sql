-- uses: touches
SELECT *, 1 + touches_before // 200 AS batch_id,
       (touches_before + touches - 1) // 200 - touches_before // 200 + 1 AS slices
FROM (SELECT conv_id, count(*) AS touches,
             CAST(sum(count(*)) OVER (ORDER BY conv_id) - count(*) AS BIGINT) AS touches_before
      FROM touches GROUP BY conv_id)
