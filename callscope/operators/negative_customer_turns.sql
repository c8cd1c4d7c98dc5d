-- Strongly negative customer turns of the latest analysis result, with the turn text of the valid transcript.
WITH v AS (
  SELECT file_uri FROM call_transcripts GROUP BY file_uri
  HAVING bool_and(
    conversation_id IS NOT NULL AND trim(conversation_id) <> ''
    AND regexp_full_match(conversation_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
    AND coalesce(channel IN ('VOICE', 'CHAT', 'EMAIL'), false)
    AND language IS NOT NULL AND trim(language) <> ''
    AND turns IS NOT NULL AND len(turns) > 0
    AND NOT coalesce(list_bool_or(list_transform(turns, lambda t: t.turn_index < 0)), false)
    AND len(list_filter(list_transform(turns, lambda t: t.turn_index), lambda x: x IS NOT NULL)) = len(list_distinct(list_transform(turns, lambda t: t.turn_index)))
    AND NOT coalesce(list_bool_or(list_transform(turns, lambda t: t.speaker IS NULL OR t.speaker NOT IN ('AGENT', 'CUSTOMER', 'SYSTEM', 'IVR'))), false)
    AND NOT coalesce(list_bool_or(list_transform(turns, lambda t: t.text IS NULL OR regexp_full_match(t.text, '\s*'))), false)
    AND NOT coalesce(list_bool_or(list_transform(turns, lambda t: t.ts_offset_sec < 0)), false)
    AND NOT coalesce(ended_at < started_at, false))),
t AS (SELECT lower(trim(conversation_id)) AS k, arg_max(turns, file_uri) AS turns FROM call_transcripts WHERE file_uri IN (SELECT file_uri FROM v) GROUP BY 1),
tt AS (SELECT k, u.turn_index AS turn_index, arg_min(u, pos) AS u FROM (SELECT k, unnest(turns) AS u, generate_subscripts(turns, 1) AS pos FROM t) GROUP BY ALL),
li AS (SELECT conversation_id, arg_min(per_turn_sentiments, (-epoch_us(analysis_completed_at), ci_conversation_name)) AS s FROM call_insights GROUP BY 1),
ps AS (SELECT conversation_id, unnest(s) AS p FROM li)
SELECT ps.conversation_id, ps.p.turn_index AS turn_index, ps.p.score AS score, tt.u.text AS text
FROM ps JOIN tt ON tt.k = ps.conversation_id AND tt.turn_index = ps.p.turn_index
WHERE ps.p.score < -0.5 AND tt.u.speaker = 'CUSTOMER'
