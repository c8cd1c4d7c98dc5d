-- Calls analysed more than once: spread of the overall score across runs.
WITH s AS (SELECT conversation_id, CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END AS e, CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END AS c,
            CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END AS r, CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END AS p,
            CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END AS d, CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END AS f FROM coach_analyses),
o AS (SELECT conversation_id, (25*e + 25*c + 20*r + 10*p + 10*d + 10*f) / 100.0 AS overall FROM s),
g AS (SELECT conversation_id, count(*) AS runs, count(overall) AS scored_runs, avg(overall) AS mean_overall, stddev_pop(overall) AS stddev_overall
      FROM o GROUP BY conversation_id HAVING count(*) > 1)
SELECT conversation_id, runs, scored_runs, mean_overall, stddev_overall,
       CASE WHEN mean_overall > 0 THEN stddev_overall / mean_overall END AS cv,
       CASE WHEN scored_runs >= 2 THEN (CASE WHEN mean_overall > 0 THEN stddev_overall / mean_overall END) < 0.05 END AS consistent
FROM g
