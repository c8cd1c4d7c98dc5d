-- Share of each score value 1..10 per dimension over current runs.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1 AND agent_id IS NOT NULL),
s AS (SELECT CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END AS e, CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END AS c,
            CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END AS r, CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END AS p,
            CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END AS d, CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END AS f FROM latest),
u AS (SELECT 'empathy' AS dimension, e AS score FROM s UNION ALL SELECT 'compliance', c FROM s UNION ALL SELECT 'resolution', r FROM s
      UNION ALL SELECT 'professionalism', p FROM s UNION ALL SELECT 'de_escalation', d FROM s UNION ALL SELECT 'efficiency', f FROM s),
g AS (SELECT dimension, score, count(*) AS calls FROM u WHERE score IS NOT NULL GROUP BY ALL)
SELECT dimension, score, calls, calls / sum(calls) OVER (PARTITION BY dimension) AS share FROM g
