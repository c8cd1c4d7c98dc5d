-- Agent-days with two or more scored calls: population variance of overall and the flat-day flag.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1 AND agent_id IS NOT NULL),
s AS (SELECT agent_id, CAST(analyzed_at AS DATE) AS day, CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END AS e, CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END AS c,
            CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END AS r, CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END AS p,
            CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END AS d, CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END AS f FROM latest),
o AS (SELECT agent_id, day, (25*e + 25*c + 20*r + 10*p + 10*d + 10*f) / 100.0 AS overall FROM s)
SELECT agent_id, day, count(overall) AS scored_calls, var_pop(overall) AS variance, var_pop(overall) < 0.5 AS suspiciously_flat
FROM o GROUP BY ALL HAVING count(overall) >= 2
