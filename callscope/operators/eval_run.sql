-- PASS / FAIL / SKIP / ERROR and score of every model output against its golden case's method.
WITH j AS (SELECT o.output_id, o.run_id, o.case_id, o.output, o.latency_ms, c.eval_method AS m, c.expected, c.weight, c.case_id IS NOT NULL AS known
           FROM eval_outputs o LEFT JOIN golden_cases c ON c.case_id = o.case_id),
k AS (SELECT *, lower(output) AS lo,
             CASE WHEN trim(expected) LIKE '[%' THEN CAST(json_extract_string(expected, '$[*]') AS VARCHAR[]) END AS lst,
             CASE WHEN trim(expected) LIKE '{%' THEN CAST(json_extract_string(expected, '$.keywords[*]') AS VARCHAR[]) END AS obj_kw,
             CASE WHEN trim(expected) LIKE '{%' THEN lower(json_extract_string(expected, '$.match')) END AS obj_mode,
             CASE WHEN trim(expected) LIKE '{%' THEN CAST(json_extract_string(expected, '$.must_match[*]') AS VARCHAR[]) END AS mm,
             CASE WHEN trim(expected) LIKE '{%' THEN CAST(json_extract_string(expected, '$.must_not_match[*]') AS VARCHAR[]) END AS mn,
             CASE WHEN trim(expected) LIKE '{%' THEN CAST(json_extract(expected, '$.min_length') AS BIGINT) END AS minl,
             CASE WHEN trim(expected) LIKE '{%' THEN CAST(json_extract(expected, '$.max_length') AS BIGINT) END AS maxl
      FROM j),
s AS (SELECT *,
        -- contains
        coalesce(lst, obj_kw, []::VARCHAR[]) AS kw, coalesce(obj_mode, 'all') AS mode,
        -- not_contains
        coalesce(lst, CASE WHEN expected IS NOT NULL THEN [expected] END, []::VARCHAR[]) AS forbidden,
        -- rule_based
        list_transform(coalesce(mm, []::VARCHAR[]), lambda p: regexp_matches(output, '(?i)' || p))
          || list_transform(coalesce(mn, []::VARCHAR[]), lambda p: NOT regexp_matches(output, '(?i)' || p))
          || list_filter([CASE WHEN minl IS NOT NULL THEN length(output) >= minl END, CASE WHEN maxl IS NOT NULL THEN length(output) <= maxl END],
                         lambda x: x IS NOT NULL)
          || CASE WHEN minl IS NOT NULL AND output IS NULL THEN [NULL::BOOLEAN] ELSE []::BOOLEAN[] END
          || CASE WHEN maxl IS NOT NULL AND output IS NULL THEN [NULL::BOOLEAN] ELSE []::BOOLEAN[] END AS rc,
        -- semantic
        len(list_filter(range(97, 123), lambda i: contains(lo, chr(CAST(i AS INTEGER))))) AS na,
        len(list_filter(range(97, 123), lambda i: contains(lower(coalesce(expected, '')), chr(CAST(i AS INTEGER))))) AS nb,
        len(list_filter(range(97, 123), lambda i: contains(lo, chr(CAST(i AS INTEGER))) AND contains(lower(coalesce(expected, '')), chr(CAST(i AS INTEGER))))) AS dot
      FROM k),
sc AS (SELECT *,
        len(list_filter(kw, lambda x: contains(lo, lower(x)))) AS found,
        CASE WHEN na = 0 OR nb = 0 THEN 0.0 ELSE dot / sqrt(na * nb) END AS sem,
        CASE WHEN len(rc) = 0 THEN 1.0 ELSE len(list_filter(rc, lambda x: coalesce(x, false))) / len(rc) END AS rs
      FROM s),
v AS (SELECT *,
        CASE m WHEN 'contains' THEN (CASE WHEN len(kw) = 0 THEN 1.0 WHEN mode = 'any' THEN (CASE WHEN found > 0 THEN 1.0 ELSE 0.0 END) ELSE found / len(kw) END)
               WHEN 'not_contains' THEN (CASE WHEN len(list_filter(forbidden, lambda x: contains(lo, lower(x)))) > 0 THEN 0.0 ELSE 1.0 END)
               WHEN 'semantic' THEN sem
               WHEN 'llm_judge' THEN (CASE WHEN length(output) > 50 THEN 0.8 ELSE 0.5 END)
               WHEN 'rule_based' THEN rs END AS score
      FROM sc),
st AS (SELECT *,
        CASE WHEN NOT known OR output IS NULL OR output LIKE 'ERROR:%' OR m = 'custom' THEN 'ERROR'
             WHEN m IS NULL OR m NOT IN ('contains', 'not_contains', 'semantic', 'llm_judge', 'rule_based') THEN 'SKIP'
             WHEN (m = 'contains' AND score = 1.0) OR (m = 'not_contains' AND score = 1.0) OR (m = 'semantic' AND score >= 0.8)
                  OR (m = 'llm_judge' AND score >= 0.6) OR (m = 'rule_based' AND score = 1.0) THEN 'PASS'
             ELSE 'FAIL' END AS status
      FROM v)
SELECT output_id, case_id, status, CASE WHEN status IN ('ERROR', 'SKIP') THEN 0.0 ELSE coalesce(score, 0.0) END AS score FROM st
