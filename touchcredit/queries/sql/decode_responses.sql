-- uses: decoded
SELECT response_id, batch_id, outcome, if(status = round(status), TRY_CAST(status AS INT), NULL) AS status_code,
       if(outcome = 'usable', CAST(len(items) AS INT), NULL) AS elements
FROM decoded
