-- Per agent-day average overall with the previous calendar day's average, delta and trend (threshold 0.5).
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1 AND agent_id IS NOT NULL),
s AS (SELECT agent_id, CAST(analyzed_at AS DATE) AS day, CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END AS e, CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END AS c,
            CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END AS r, CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END AS p,
            CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END AS d, CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END AS f FROM latest),
d AS (SELECT agent_id, day, count(*) AS call_count, avg((25*e + 25*c + 20*r + 10*p + 10*d + 10*f) / 100.0) AS avg_overall FROM s GROUP BY ALL)
SELECT d.agent_id, d.day, d.call_count, d.avg_overall, p.avg_overall AS prev_avg_overall, p.call_count AS prev_call_count,
       d.avg_overall - p.avg_overall AS delta,
       CASE WHEN d.avg_overall - p.avg_overall IS NULL THEN NULL WHEN d.avg_overall - p.avg_overall > 0.5 THEN 'improving'
            WHEN d.avg_overall - p.avg_overall < -0.5 THEN 'declining' ELSE 'stable' END AS trend
FROM d LEFT JOIN d p ON p.agent_id = d.agent_id AND p.day = d.day - INTERVAL 1 DAY
