-- uses: shares
-- Each donor is paired with each of its receivers, except among holders, where all gifts are alike.
WITH gifts AS (
    SELECT d.conv_id, d.phase, d.session_id AS giver, r.session_id,
           d.share_before / count(*) OVER (PARTITION BY d.conv_id, d.phase, d.session_id) AS gift
    FROM shares d JOIN shares r USING (conv_id, phase)
    WHERE d.donor AND d.share_before > 0 AND NOT r.donor AND d.phase <> 'holder'
      AND (r.phase = 'initializer' OR r.share_before >= 0.1)
      AND if(d.phase = 'initializer', r.position < d.position, r.position > d.position)
), pooled AS (
    SELECT *, count(*) FILTER (NOT donor) OVER journey AS receivers,
           sum(if(donor, share_before, 0)) OVER journey AS donated
    FROM shares WINDOW journey AS (PARTITION BY conv_id, phase)
)
SELECT pooled.*,
       CASE WHEN phase = 'holder' AND receivers > 0 THEN if(donor, 0, share_before + donated / receivers)
            WHEN gave THEN 0
            ELSE share_before + coalesce(received, 0) END AS share_after
FROM pooled
LEFT JOIN (SELECT conv_id, phase, session_id, sum(gift) AS received FROM gifts GROUP BY ALL)
    USING (conv_id, phase, session_id)
LEFT JOIN (SELECT DISTINCT conv_id, phase, giver AS session_id, true AS gave FROM gifts)
    USING (conv_id, phase, session_id)
