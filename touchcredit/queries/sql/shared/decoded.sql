WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS answer
    FROM (SELECT DISTINCT * FROM scorer_responses)
), fields AS (
    SELECT *, CASE WHEN json_type(answer, '$.statusCode') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN CAST(json_extract(answer, '$.statusCode') AS DOUBLE) END AS status,
           CASE WHEN json_type(answer, '$.value') = 'ARRAY' THEN json_extract(answer, '$.value[*]') END AS items
    FROM parsed
)
SELECT *, CASE
    WHEN body IS NULL THEN 'no_answer'
    WHEN answer IS NULL THEN 'not_json'
    WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
    WHEN len(items) = len([e FOR e IN items IF json_extract_string(e, '$.conversion_id') IS NOT NULL
                                           AND json_extract_string(e, '$.session_id') IS NOT NULL
                                           AND json_type(e, '$.ihc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) THEN 'usable'
    ELSE 'bad_value' END AS outcome
FROM fields
