-- uses: appended_credit
SELECT conv_id, session_id, ihc FROM appended_credit
