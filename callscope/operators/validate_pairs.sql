-- Per conversation folder with a landed file: presence of both files and whether the ids inside match the folder.
WITH t AS (SELECT lower(s[len(s) - 1]) AS folder_id, bool_or(coalesce(lower(trim(conversation_id)) <> lower(s[len(s) - 1]) AND trim(conversation_id) <> '', true)
                  OR trim(conversation_id) = '') AS mism
           FROM (SELECT conversation_id, string_split(regexp_extract(file_uri, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1), '/') AS s FROM call_transcripts
                 WHERE regexp_extract(file_uri, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1) <> '')
           WHERE s[len(s) - 1] IS NOT NULL GROUP BY 1),
m AS (SELECT lower(s[len(s) - 1]) AS folder_id, bool_or(coalesce(lower(trim(conversation_id)) <> lower(s[len(s) - 1]) AND trim(conversation_id) <> '', true)
             OR trim(conversation_id) = '') AS mism
      FROM (SELECT conversation_id, string_split(regexp_extract(file_uri, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1), '/') AS s FROM call_metadata
            WHERE regexp_extract(file_uri, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1) <> '')
      WHERE s[len(s) - 1] IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(t.folder_id, m.folder_id) AS conversation_id, t.folder_id IS NOT NULL AS has_transcript, m.folder_id IS NOT NULL AS has_metadata,
             coalesce(t.mism, false) AS tm, coalesce(m.mism, false) AS mm
      FROM t FULL JOIN m ON t.folder_id = m.folder_id),
i AS (SELECT *, list_filter([CASE WHEN NOT has_transcript THEN 'missing_transcript' END, CASE WHEN NOT has_metadata THEN 'missing_metadata' END,
                             CASE WHEN tm THEN 'transcript_id_mismatch' END, CASE WHEN mm THEN 'metadata_id_mismatch' END], lambda x: x IS NOT NULL) AS issues FROM j)
SELECT conversation_id, has_transcript, has_metadata, issues, len(issues) = 0 AS valid FROM i
