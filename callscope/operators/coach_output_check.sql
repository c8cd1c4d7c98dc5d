-- Output-contract error codes of every coaching run.
WITH a AS (
  SELECT analysis_id, turn_count, strengths, coaching_points,
         [empathy_score, compliance_score, resolution_score, professionalism_score, de_escalation_score, efficiency_score] AS s,
         flatten(list_transform(coalesce(assessments, []), lambda x: coalesce(x.evidence, []))) AS ev
  FROM coach_analyses),
e AS (
  SELECT analysis_id, list_sort(list_distinct(list_filter([
    CASE WHEN list_count(s) < 6 THEN 'score_missing' END,
    CASE WHEN len(list_filter(s, lambda v: v IS NOT NULL AND (v < 1 OR v > 10))) > 0 THEN 'score_range' END,
    CASE WHEN strengths IS NULL OR len(strengths) = 0 THEN 'no_strength' END,
    CASE WHEN (coaching_points IS NULL OR len(coaching_points) = 0) AND len(list_filter(s, lambda v: v IS NOT NULL AND v <= 4)) > 0 THEN 'no_point' END,
    CASE WHEN len(list_filter(ev, lambda x: x.severity IS NULL OR x.severity NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW'))) > 0 THEN 'bad_severity' END,
    CASE WHEN len(list_filter(ev, lambda x: x.turn_index < 0 OR x.turn_index >= turn_count)) > 0 THEN 'bad_turn' END,
    CASE WHEN len(list_filter(ev, lambda x: length(x.quote) > 150)) > 0 THEN 'long_quote' END
  ], lambda c: c IS NOT NULL))) AS errors
  FROM a)
SELECT analysis_id, errors, len(errors) = 0 AS valid FROM e
