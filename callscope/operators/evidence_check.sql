-- Status of every evidence quote of every analysis against the cited turn of the call's valid transcript.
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
a AS (SELECT analysis_id, lower(trim(conversation_id)) AS k, unnest(assessments) AS a, generate_subscripts(assessments, 1) - 1 AS assessment_pos FROM coach_analyses),
e AS (SELECT analysis_id, k, assessment_pos, unnest(a.evidence) AS e, generate_subscripts(a.evidence, 1) - 1 AS evidence_pos FROM a),
j AS (SELECT e.*, t.turns, t.k IS NOT NULL AS has_t,
             list_filter(coalesce(t.turns, []), lambda x: x.turn_index = e.e.turn_index) AS m FROM e LEFT JOIN t ON t.k = e.k)
SELECT analysis_id, CAST(assessment_pos AS BIGINT) AS assessment_pos, CAST(evidence_pos AS BIGINT) AS evidence_pos,
       CASE WHEN NOT has_t THEN 'no_transcript'
            WHEN len(m) = 0 THEN 'bad_turn'
            WHEN length(e.quote) > 150 THEN 'too_long'
            WHEN NOT contains(regexp_replace(lower(coalesce(m[1].text, '')), '\s+', ' ', 'g'), regexp_replace(lower(coalesce(e.quote, '')), '\s+', ' ', 'g')) THEN 'not_found'
            ELSE 'ok' END AS status
FROM j
