-- Weekly score averages of current runs, one row per axis.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1 AND agent_id IS NOT NULL),
s AS (SELECT agent_id, CAST(date_trunc('week', CAST(analyzed_at AS DATE)) AS DATE) AS week_start, CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END AS e, CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END AS c,
            CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END AS r, CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END AS p,
            CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END AS d, CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END AS f FROM latest),
w AS (SELECT agent_id, week_start, avg(e) AS empathy, avg(c) AS compliance, avg(r) AS resolution, avg(p) AS professionalism, avg(d) AS de_escalation, avg(f) AS efficiency
      FROM s GROUP BY ALL)
SELECT agent_id, week_start, axis, value FROM w UNPIVOT INCLUDE NULLS (value FOR axis IN (empathy, compliance, resolution, professionalism, de_escalation, efficiency))
