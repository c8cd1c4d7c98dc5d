-- Agreement of model and expert per dimension over every review paired with the call's current run.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1),
s AS (SELECT conversation_id, issue_types,
             CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END AS e, CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END AS c,
             CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END AS r, CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END AS p,
             CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END AS d, CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END AS f
      FROM latest),
j AS (SELECT rv.*, s.e, s.c, CAST(round((25*s.e + 25*s.c + 20*s.r + 10*s.p + 10*s.d + 10*s.f) / 100.0) AS BIGINT) AS o, s.issue_types,
             list_distinct(coalesce(rv.expert_issue_types, [])) AS ei, list_distinct(coalesce(s.issue_types, [])) AS mi
      FROM expert_reviews rv JOIN s USING (conversation_id)),
dims AS (
  SELECT 'empathy' AS dimension, expert_empathy_score AS x, e AS m FROM j
  UNION ALL SELECT 'compliance', expert_compliance_score, c FROM j
  UNION ALL SELECT 'overall', expert_overall_score, o FROM j),
g AS (SELECT dimension, count(*) FILTER (WHERE x IS NOT NULL AND m IS NOT NULL) AS pairs,
             count(*) FILTER (WHERE x IS NOT NULL AND m IS NOT NULL AND x = m) AS ex,
             count(*) FILTER (WHERE x IS NOT NULL AND m IS NOT NULL AND abs(x - m) <= 1) AS w1
      FROM dims GROUP BY dimension),
iss AS (SELECT 'issues' AS dimension, count(*) AS pairs,
               avg(CASE WHEN len(list_distinct(list_concat(ei, mi))) = 0 THEN 1.0
                        ELSE len(list_intersect(ei, mi)) / len(list_distinct(list_concat(ei, mi))) END) AS j
        FROM j)
SELECT dimension, pairs, CASE WHEN pairs > 0 THEN ex / pairs END AS exact_rate, CASE WHEN pairs > 0 THEN w1 / pairs END AS within1_rate,
       CASE WHEN pairs > 0 THEN w1 / pairs > 0.8 END AS target_met FROM g
UNION ALL
SELECT dimension, pairs, j, NULL, j > 0.8 FROM iss
