-- uses: decoded
SELECT response_id, received_at, position, json_extract_string(e, '$.conversion_id') AS conv_id,
       json_extract_string(e, '$.session_id') AS session_id, CAST(json_extract(e, '$.ihc') AS DOUBLE) AS ihc
FROM (SELECT response_id, received_at, unnest(items) AS e, CAST(generate_subscripts(items, 1) AS INT) AS position
      FROM decoded WHERE outcome = 'usable')
