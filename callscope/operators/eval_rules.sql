-- Rule-based checks of outputs: required and forbidden patterns and length limits, with failed rule descriptions.
WITH j AS (SELECT o.output_id, o.output, c.expected FROM eval_outputs o JOIN golden_cases c ON c.case_id = o.case_id
           WHERE c.eval_method = 'rule_based' AND o.output IS NOT NULL),
k AS (SELECT *,
             CASE WHEN trim(expected) LIKE '{%' THEN CAST(json_extract_string(expected, '$.must_match[*]') AS VARCHAR[]) END AS mm,
             CASE WHEN trim(expected) LIKE '{%' THEN CAST(json_extract_string(expected, '$.must_not_match[*]') AS VARCHAR[]) END AS mn,
             CASE WHEN trim(expected) LIKE '{%' THEN CAST(json_extract(expected, '$.min_length') AS BIGINT) END AS minl,
             CASE WHEN trim(expected) LIKE '{%' THEN CAST(json_extract(expected, '$.max_length') AS BIGINT) END AS maxl
      FROM j),
r AS (SELECT output_id,
        list_transform(coalesce(mm, []::VARCHAR[]), lambda p: {'d': 'must_match:' || p, 'ok': regexp_matches(output, '(?i)' || p)})
        || list_transform(coalesce(mn, []::VARCHAR[]), lambda p: {'d': 'must_not_match:' || p, 'ok': NOT regexp_matches(output, '(?i)' || p)})
        || list_filter([CASE WHEN minl IS NOT NULL THEN {'d': 'min_length:' || CAST(minl AS VARCHAR), 'ok': length(output) >= minl} END,
                        CASE WHEN maxl IS NOT NULL THEN {'d': 'max_length:' || CAST(maxl AS VARCHAR), 'ok': length(output) <= maxl} END],
                       lambda x: x IS NOT NULL) AS rc
      FROM k)
SELECT output_id, CAST(len(rc) AS BIGINT) AS rules, CAST(len(list_filter(rc, lambda x: coalesce(x.ok, false))) AS BIGINT) AS passed_rules,
       CASE WHEN len(rc) = 0 THEN 1.0 ELSE len(list_filter(rc, lambda x: coalesce(x.ok, false))) / len(rc) END AS score,
       list_sort(list_transform(list_filter(rc, lambda x: NOT coalesce(x.ok, false)), lambda x: x.d)) AS violations
FROM r
