-- One clean call row per conversation with a usable transcript and usable metadata.
WITH t AS (
  SELECT lower(trim(conversation_id)) AS k, arg_max(len(turns), file_uri) AS turn_count FROM (SELECT DISTINCT * FROM call_transcripts)
  WHERE nullif(lower(trim(conversation_id)), '') IS NOT NULL
    AND coalesce(channel IN ('VOICE', 'CHAT', 'EMAIL'), false) AND language IS NOT NULL AND trim(language) <> ''
    AND len(turns) >= 1
    AND coalesce(list_bool_and(list_transform(turns, lambda x: x.turn_index >= 0 AND x.speaker IN ('AGENT', 'CUSTOMER', 'SYSTEM', 'IVR')
        AND x.text IS NOT NULL AND NOT regexp_full_match(x.text, '\s*') AND x.ts_offset_sec >= 0)), false)
  GROUP BY 1),
m AS (
  SELECT lower(trim(conversation_id)) AS k, arg_max({'a': agent_id, 'b': business_line, 'q': queue, 's': started_at}, file_uri) AS r
  FROM (SELECT DISTINCT * FROM call_metadata)
  WHERE nullif(lower(trim(conversation_id)), '') IS NOT NULL
    AND trim(coalesce(direction, '')) <> '' AND trim(coalesce(business_line, '')) <> '' AND trim(coalesce(queue, '')) <> ''
    AND trim(coalesce(agent_id, '')) <> '' AND business_line IN ('COLLECTIONS', 'LOANS')
    AND coalesce(call_outcome IN ('PAYMENT_ARRANGED', 'PROMISE_TO_PAY', 'PAID_IN_FULL', 'HARDSHIP_REFERRAL', 'DISPUTE_LOGGED',
        'CALLBACK_SCHEDULED', 'NO_RESOLUTION', 'ESCALATED', 'WRONG_PARTY', 'INFORMATION_PROVIDED', 'COMPLAINT_LOGGED'), false)
    AND (duration_sec IS NULL OR duration_sec >= 0)
  GROUP BY 1)
SELECT m.k AS conversation_id, m.r.a AS agent_id, m.r.b AS business_line, m.r.q AS queue, m.r.s AS started_at, CAST(t.turn_count AS BIGINT) AS turn_count
FROM m JOIN t USING (k)
