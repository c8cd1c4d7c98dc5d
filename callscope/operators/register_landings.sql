-- Registry rows folded from landing events.
WITH p AS (SELECT *, string_split(regexp_extract(object_uri, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1), '/') AS s FROM file_landings
           WHERE regexp_extract(object_uri, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1) <> ''),
e AS (SELECT s[len(s) - 1] AS conversation_id, s[len(s)] AS file, event_type, landed_at, landing_id FROM p WHERE len(s) >= 4),
l AS (SELECT conversation_id, file, arg_max(event_type, (landed_at, landing_id)) AS last_event FROM e GROUP BY ALL),
f AS (SELECT conversation_id,
        coalesce(bool_or(file = 'transcription.json' AND last_event = 'OBJECT_FINALIZE'), false) AS has_transcript,
        coalesce(bool_or(file = 'metadata.json' AND last_event = 'OBJECT_FINALIZE'), false) AS has_metadata,
        coalesce(bool_or(file = 'audio.wav' AND last_event = 'OBJECT_FINALIZE'), false) AS has_audio
      FROM l GROUP BY 1)
SELECT f.conversation_id, has_transcript, has_metadata, has_audio, has_transcript AND has_metadata AS ready_for_ci,
       (SELECT min(landed_at) FROM e WHERE e.conversation_id = f.conversation_id) AS first_seen_at, 'NEW' AS status
FROM f
