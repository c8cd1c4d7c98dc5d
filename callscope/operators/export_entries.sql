-- Valid transcripts as ordered entries of the analysis service: role, user id, absolute start in microseconds, text.
WITH tv_r AS (
  SELECT file_uri, list_filter([
    CASE WHEN conversation_id IS NULL OR trim(conversation_id) = '' THEN 'missing_conversation_id' END,
    CASE WHEN NOT (conversation_id IS NULL OR trim(conversation_id) = '')
          AND NOT regexp_full_match(conversation_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'bad_conversation_id' END,
    CASE WHEN channel IS NULL OR channel NOT IN ('VOICE', 'CHAT', 'EMAIL') THEN 'bad_channel' END,
    CASE WHEN language IS NULL OR trim(language) = '' THEN 'missing_language' END,
    CASE WHEN turns IS NULL OR len(turns) = 0 THEN 'no_turns' END,
    CASE WHEN coalesce(list_bool_or(list_transform(turns, lambda t: t.turn_index < 0)), false)
          OR len(list_filter(list_transform(turns, lambda t: t.turn_index), lambda x: x IS NOT NULL))
             > len(list_distinct(list_transform(turns, lambda t: t.turn_index))) THEN 'bad_turn_index' END,
    CASE WHEN coalesce(list_bool_or(list_transform(turns, lambda t: t.speaker IS NULL OR t.speaker NOT IN ('AGENT', 'CUSTOMER', 'SYSTEM', 'IVR'))), false) THEN 'bad_speaker' END,
    CASE WHEN coalesce(list_bool_or(list_transform(turns, lambda t: t.text IS NULL OR regexp_full_match(t.text, '\s*'))), false) THEN 'empty_text' END,
    CASE WHEN coalesce(list_bool_or(list_transform(turns, lambda t: t.ts_offset_sec < 0)), false) THEN 'bad_offset' END,
    CASE WHEN ended_at < started_at THEN 'end_before_start' END
  ], lambda x: x IS NOT NULL) AS e
  FROM call_transcripts),
tv AS (SELECT file_uri, list_sort(list_distinct(flatten(list(e)))) AS errors, len(list_distinct(flatten(list(e)))) = 0 AS valid
FROM tv_r GROUP BY file_uri),
ok AS (SELECT DISTINCT ON (file_uri) file_uri, started_at, turns FROM call_transcripts WHERE file_uri IN (SELECT file_uri FROM tv WHERE valid)),
e AS (SELECT file_uri, started_at, unnest(turns) AS t, generate_subscripts(turns, 1) AS p FROM ok),
o AS (SELECT *, row_number() OVER (PARTITION BY file_uri ORDER BY t.turn_index, p) - 1 AS position FROM e)
SELECT file_uri, CAST(position AS BIGINT) AS position,
       CASE t.speaker WHEN 'AGENT' THEN 'HUMAN_AGENT' WHEN 'CUSTOMER' THEN 'END_USER' ELSE 'AUTOMATED' END AS role,
       CAST(CASE t.speaker WHEN 'AGENT' THEN 2 WHEN 'CUSTOMER' THEN 1 ELSE 3 END AS BIGINT) AS user_id,
       epoch_us(started_at) + CAST(round(t.ts_offset_sec * 1e6) AS BIGINT) AS start_usec,
       t.text AS text
FROM o
