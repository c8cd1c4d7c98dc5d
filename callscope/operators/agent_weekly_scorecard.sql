-- Weekly agent scorecard per Monday week over the current run of each call.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
    FROM coach_analyses) WHERE rn = 1
), calls AS (
  SELECT conversation_id, agent_id, CAST(analyzed_at AS DATE) AS day, resolution_achieved, issue_types, resolution_score AS res,
         CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END AS emp,
         CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END AS comp,
         (CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END * 25
          + CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END * 25
          + CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END * 20
          + CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END * 10
          + CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END * 10
          + CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END * 10) / 100.0 AS overall
  FROM latest WHERE agent_id IS NOT NULL
), w AS (
  SELECT *, CAST(date_trunc('week', day) AS DATE) AS week_start FROM calls
), base AS (
  SELECT agent_id, week_start, count(*) AS total_calls, count(DISTINCT day) AS days_with_calls,
         avg(emp) AS avg_empathy, avg(comp) AS avg_compliance,
         avg(CASE WHEN res BETWEEN 1 AND 10 THEN res END) AS avg_resolution, avg(overall) AS avg_overall,
         CAST(coalesce(sum(len(list_filter(coalesce(issue_types, []), lambda x: x LIKE 'THREAT\_%' ESCAPE '\' OR x LIKE 'MISSING\_%' ESCAPE '\' OR x = 'HARASSMENT'))), 0) AS BIGINT) AS breach_count,
         count(*) FILTER (WHERE resolution_achieved) * 1.0 / count(*) AS resolution_rate
  FROM w GROUP BY ALL
), d AS (
  SELECT agent_id, week_start, list({'day': day, 'call_count': n, 'avg_overall': a} ORDER BY day) AS daily
  FROM (SELECT agent_id, week_start, day, count(*) AS n, avg(overall) AS a FROM w GROUP BY ALL) GROUP BY ALL
), b AS (
  SELECT agent_id, week_start, list(conversation_id ORDER BY overall DESC, conversation_id) FILTER (WHERE rk <= 2) AS best_calls
  FROM (SELECT *, row_number() OVER (PARTITION BY agent_id, week_start ORDER BY overall DESC, conversation_id) AS rk FROM w WHERE overall IS NOT NULL) GROUP BY ALL
), wo AS (
  SELECT agent_id, week_start, list(conversation_id ORDER BY overall ASC, conversation_id) FILTER (WHERE rk <= 2) AS worst_calls
  FROM (SELECT *, row_number() OVER (PARTITION BY agent_id, week_start ORDER BY overall ASC, conversation_id) AS rk FROM w WHERE overall IS NOT NULL) GROUP BY ALL
)
SELECT x.agent_id, x.week_start, x.total_calls, x.days_with_calls, x.avg_empathy, x.avg_compliance, x.avg_resolution, x.avg_overall,
       x.breach_count, x.resolution_rate, p.avg_overall AS prev_week_avg_overall, x.avg_overall - p.avg_overall AS overall_delta,
       d.daily, coalesce(b.best_calls, []) AS best_calls, coalesce(wo.worst_calls, []) AS worst_calls
FROM base x LEFT JOIN d USING (agent_id, week_start) LEFT JOIN b USING (agent_id, week_start) LEFT JOIN wo USING (agent_id, week_start)
LEFT JOIN base p ON p.agent_id = x.agent_id AND p.week_start = x.week_start - INTERVAL 7 DAY
