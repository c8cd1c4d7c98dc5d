-- Pairing of transcript and metadata files by conversation key.
WITH t AS (SELECT nullif(lower(trim(conversation_id)), '') AS k, count(DISTINCT file_uri) AS n FROM call_transcripts GROUP BY 1),
m AS (SELECT nullif(lower(trim(conversation_id)), '') AS k, count(DISTINCT file_uri) AS n FROM call_metadata GROUP BY 1)
SELECT coalesce(t.k, m.k) AS conversation_id, t.k IS NOT NULL AS has_transcript, m.k IS NOT NULL AS has_metadata,
       t.k IS NOT NULL AND m.k IS NOT NULL AS paired, coalesce(t.n, 0) AS transcript_files, coalesce(m.n, 0) AS metadata_files
FROM (SELECT * FROM t WHERE k IS NOT NULL) t FULL OUTER JOIN (SELECT * FROM m WHERE k IS NOT NULL) m ON t.k = m.k
