-- Daily agent scorecard over the current analysis run of each call.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
    FROM coach_analyses) WHERE rn = 1
), calls AS (
  SELECT conversation_id, agent_id, CAST(analyzed_at AS DATE) AS day, resolution_achieved, issue_types,
         CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END AS emp,
         CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END AS comp,
         (CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END * 25
          + CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END * 25
          + CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END * 20
          + CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END * 10
          + CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END * 10
          + CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END * 10) / 100.0 AS overall
  FROM latest WHERE agent_id IS NOT NULL
), base AS (
  SELECT agent_id, day, count(*) AS call_count, avg(emp) AS avg_empathy, avg(comp) AS avg_compliance,
         avg(overall) AS avg_overall,
         count(*) FILTER (WHERE resolution_achieved) * 1.0 / count(*) AS resolution_rate,
         CAST(coalesce(sum(len(list_filter(coalesce(issue_types, []), lambda x: x LIKE 'THREAT\_%' ESCAPE '\' OR x LIKE 'MISSING\_%' ESCAPE '\' OR x = 'HARASSMENT'))), 0) AS BIGINT) AS breach_count,
         arg_min(conversation_id, (-overall, conversation_id)) FILTER (WHERE overall IS NOT NULL) AS best_call,
         arg_min(conversation_id, (overall, conversation_id)) FILTER (WHERE overall IS NOT NULL) AS worst_call
  FROM calls GROUP BY agent_id, day
), issues AS (
  SELECT agent_id, day, issue, count(*) AS n FROM (SELECT agent_id, day, unnest(issue_types) AS issue FROM calls)
  WHERE issue IS NOT NULL GROUP BY ALL
), top AS (
  SELECT agent_id, day, list(issue ORDER BY n DESC, issue ASC) AS top_issues FROM (
    SELECT *, row_number() OVER (PARTITION BY agent_id, day ORDER BY n DESC, issue ASC) AS rk FROM issues) WHERE rk <= 5
  GROUP BY agent_id, day
)
SELECT b.agent_id, b.day, b.call_count, b.avg_empathy, b.avg_compliance, b.avg_overall, b.resolution_rate, b.breach_count,
       p.avg_overall AS prev_avg_overall, b.avg_overall - p.avg_overall AS delta,
       CASE WHEN p.avg_overall IS NULL OR b.avg_overall IS NULL THEN NULL
            WHEN b.avg_overall - p.avg_overall > 0.5 THEN 'improving'
            WHEN b.avg_overall - p.avg_overall < -0.5 THEN 'declining' ELSE 'stable' END AS trend,
       coalesce(t.top_issues, []) AS top_issues, b.best_call, b.worst_call
FROM base b LEFT JOIN top t USING (agent_id, day)
LEFT JOIN base p ON p.agent_id = b.agent_id AND p.day = b.day - INTERVAL 1 DAY
