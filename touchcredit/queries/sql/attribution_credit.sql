-- uses: model_credit
SELECT conv_id, session_id, ihc FROM model_credit
