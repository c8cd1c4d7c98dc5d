-- Expected risk flags of labelled test calls against the flags produced from phrase hits.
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
u AS (SELECT k, unnest(turns) AS u FROM t),
r AS (SELECT rule_id, coalesce(matcher_id, replace(lower(display_name), ' ', '_')) AS matcher_id, category, phrase,
             coalesce(case_sensitive, false) AS cs, coalesce(negated, false) AS neg, speaker_role FROM phrase_rules),
h AS (
SELECT DISTINCT u.k AS conversation_id, r.rule_id, r.matcher_id, r.category, r.phrase, r.neg AS negated, u.u.turn_index AS turn_index, u.u.speaker AS speaker,
       substr(u.u.text, 1, 200) AS snippet
FROM u, r
WHERE (r.speaker_role IS NULL OR r.speaker_role = u.u.speaker)
  AND (CASE WHEN r.cs THEN contains(u.u.text, r.phrase) ELSE contains(lower(u.u.text), lower(r.phrase)) END) <> r.neg),
p AS (SELECT conversation_id,
             bool_or(category = 'compliance' AND speaker = 'AGENT') AS v,
             bool_or(category = 'escalation' AND speaker = 'CUSTOMER') AS e,
             bool_or(category = 'vulnerability') AS vu
      FROM h WHERE NOT negated GROUP BY 1),
f AS (SELECT t.k AS conversation_id,
             list_sort(list_filter([CASE WHEN p.v THEN 'AGENT_COMPLIANCE_VIOLATION' END, CASE WHEN p.e THEN 'CUSTOMER_ESCALATION' END,
                                    CASE WHEN p.vu THEN 'VULNERABILITY_DETECTED' END], lambda x: x IS NOT NULL)) AS ci_flags
      FROM t LEFT JOIN p ON p.conversation_id = t.k),
m AS (SELECT lower(trim(conversation_id)) AS k, arg_max(labels, file_uri) AS labels FROM call_metadata
      WHERE lower(trim(conversation_id)) <> '' GROUP BY 1),
x AS (SELECT m.k AS conversation_id,
             list_sort(list_distinct(list_filter(coalesce(m.labels.expected_risk_flags, []), lambda y: y IS NOT NULL))) AS expected,
             coalesce(f.ci_flags, []::VARCHAR[]) AS produced
      FROM m LEFT JOIN f ON f.conversation_id = m.k WHERE m.labels.test_case IS NOT NULL)
SELECT conversation_id, expected,
       list_sort(list_filter(expected, lambda y: NOT list_contains(produced, y))) AS missing,
       list_sort(list_filter(list_distinct(produced), lambda y: NOT list_contains(expected, y))) AS unexpected,
       len(list_filter(expected, lambda y: NOT list_contains(produced, y))) = 0 AND len(list_filter(produced, lambda y: NOT list_contains(expected, y))) = 0 AS match
FROM x
