-- Monthly averages with the previous calendar month.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                 FROM coach_analyses) WHERE rn = 1),
m AS (SELECT agent_id, CAST(date_trunc('month', CAST(analyzed_at AS DATE)) AS DATE) AS month, count(*) AS calls,
        avg((CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END * 25
         + CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END * 25
         + CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END * 20
         + CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END * 10
         + CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END * 10
         + CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END * 10) / 100.0) AS avg_overall
      FROM latest GROUP BY ALL)
SELECT a.agent_id, a.month, a.calls, a.avg_overall, p.avg_overall AS prev_avg_overall
FROM m a LEFT JOIN m p ON p.agent_id IS NOT DISTINCT FROM a.agent_id AND p.month = a.month - INTERVAL 1 MONTH
