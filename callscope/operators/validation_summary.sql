-- Valid and invalid landed files per landing date (path segment after the bucket) and kind.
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
mv_r AS (
  SELECT file_uri, list_filter([
    CASE WHEN conversation_id IS NULL OR trim(conversation_id) = '' THEN 'missing_conversation_id' END,
    CASE WHEN direction IS NULL OR trim(direction) = '' THEN 'missing_direction' END,
    CASE WHEN NOT (direction IS NULL OR trim(direction) = '') AND direction NOT IN ('INBOUND', 'OUTBOUND') THEN 'bad_direction' END,
    CASE WHEN business_line IS NULL OR trim(business_line) = '' THEN 'missing_business_line' END,
    CASE WHEN NOT (business_line IS NULL OR trim(business_line) = '') AND business_line NOT IN ('COLLECTIONS', 'LOANS') THEN 'bad_business_line' END,
    CASE WHEN queue IS NULL OR trim(queue) = '' THEN 'missing_queue' END,
    CASE WHEN NOT (queue IS NULL OR trim(queue) = '') AND queue NOT IN ('STANDARD', 'HARDSHIP', 'DISPUTE', 'SUPPORT', 'ESCALATION') THEN 'bad_queue' END,
    CASE WHEN agent_id IS NULL OR trim(agent_id) = '' THEN 'missing_agent_id' END,
    CASE WHEN call_outcome IS NOT NULL AND call_outcome NOT IN ('PAYMENT_ARRANGED', 'PROMISE_TO_PAY', 'PAID_IN_FULL', 'HARDSHIP_REFERRAL',
      'DISPUTE_LOGGED', 'CALLBACK_SCHEDULED', 'NO_RESOLUTION', 'ESCALATED', 'WRONG_PARTY', 'INFORMATION_PROVIDED', 'COMPLAINT_LOGGED') THEN 'bad_outcome' END,
    CASE WHEN duration_sec < 0 THEN 'bad_duration' END
  ], lambda x: x IS NOT NULL) AS e
  FROM call_metadata),
mv AS (SELECT file_uri, list_sort(list_distinct(flatten(list(e)))) AS errors, len(list_distinct(flatten(list(e)))) = 0 AS valid
FROM mv_r GROUP BY file_uri),
a AS (SELECT 'transcription' AS kind, file_uri, valid FROM tv UNION ALL SELECT 'metadata', file_uri, valid FROM mv),
d AS (SELECT kind, file_uri, valid,
             try_strptime(string_split(regexp_extract(file_uri, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1), '/')[2], '%Y-%m-%d')::DATE AS landing_date
      FROM a)
SELECT landing_date, kind, count(DISTINCT file_uri) AS total, count(DISTINCT file_uri) FILTER (WHERE valid) AS valid_count,
       count(DISTINCT file_uri) - count(DISTINCT file_uri) FILTER (WHERE valid) AS invalid_count,
       (count(DISTINCT file_uri) FILTER (WHERE valid)) / count(DISTINCT file_uri) AS valid_rate
FROM d GROUP BY landing_date, kind
