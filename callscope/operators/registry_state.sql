-- Registry rows implied by landings, analysis-service results and coaching runs.
WITH p AS (SELECT *, string_split(regexp_extract(object_uri, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1), '/') AS s FROM file_landings
           WHERE regexp_extract(object_uri, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1) <> ''),
e AS (SELECT s[len(s) - 1] AS conversation_id, s[len(s)] AS file, event_type, landed_at, landing_id FROM p WHERE len(s) >= 4),
l AS (SELECT conversation_id, file, arg_max(event_type, (landed_at, landing_id)) AS last_event FROM e GROUP BY ALL),
f AS (SELECT conversation_id,
        coalesce(bool_or(file = 'transcription.json' AND last_event = 'OBJECT_FINALIZE'), false) AS has_transcript,
        coalesce(bool_or(file = 'metadata.json' AND last_event = 'OBJECT_FINALIZE'), false) AS has_metadata,
        coalesce(bool_or(file = 'audio.wav' AND last_event = 'OBJECT_FINALIZE'), false) AS has_audio
      FROM l GROUP BY 1),
reg AS (SELECT f.conversation_id, has_transcript, has_metadata, has_audio, has_transcript AND has_metadata AS ready_for_ci,
       (SELECT min(landed_at) FROM e WHERE e.conversation_id = f.conversation_id) AS first_seen_at, 'NEW' AS status
FROM f),
ins AS (SELECT lower(trim(conversation_id)) AS conversation_id, max(analysis_completed_at) AS enriched_at FROM call_insights
        WHERE lower(trim(conversation_id)) <> '' GROUP BY 1),
cur AS (SELECT conversation_id, max_by(analysis_id, (analyzed_at, analysis_id)) AS latest_analysis_id, max(analyzed_at) AS coached_at
        FROM (SELECT lower(trim(conversation_id)) AS conversation_id, analysis_id, analyzed_at FROM coach_analyses) WHERE conversation_id <> '' GROUP BY 1)
SELECT reg.conversation_id,
       CASE WHEN latest_analysis_id IS NOT NULL THEN 'COACHED' WHEN enriched_at IS NOT NULL THEN 'ENRICHED' ELSE 'NEW' END AS status,
       has_transcript, has_metadata, ready_for_ci, first_seen_at AS created_at, enriched_at, coached_at, latest_analysis_id,
       greatest(first_seen_at, enriched_at, coached_at) AS updated_at
FROM reg LEFT JOIN ins USING (conversation_id) LEFT JOIN cur USING (conversation_id)
