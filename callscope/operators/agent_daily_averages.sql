-- Per agent-day means of the six scores over the current run of each call.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                 FROM coach_analyses) WHERE rn = 1 AND agent_id IS NOT NULL)
SELECT agent_id, CAST(analyzed_at AS DATE) AS day,
       arg_max(business_line, (analyzed_at, analysis_id)) AS business_line,
       count(*) AS call_count,
       avg(CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END) AS avg_empathy,
       avg(CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END) AS avg_compliance,
       avg(CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END) AS avg_resolution,
       avg(CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END) AS avg_professionalism,
       avg(CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END) AS avg_de_escalation,
       avg(CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END) AS avg_efficiency
FROM latest GROUP BY agent_id, CAST(analyzed_at AS DATE)
