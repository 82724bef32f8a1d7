-- uses: redistributed
SELECT conv_id, session_id, donor, share_before, share_after FROM redistributed WHERE phase = 'closer'
