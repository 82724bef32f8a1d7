-- uses: batched_touches
SELECT conv_id, session_id, record_number, batch_id FROM batched_touches
