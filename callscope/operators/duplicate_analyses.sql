-- Calls analysed more than once with the spread of the overall score.
WITH s AS (
  SELECT conversation_id,
    (CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END * 25
     + CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END * 25
     + CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END * 20
     + CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END * 10
     + CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END * 10
     + CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END * 10) / 100.0 AS overall
  FROM coach_analyses)
SELECT conversation_id, count(*) AS runs, min(overall) AS overall_min, max(overall) AS overall_max,
       CASE WHEN count(overall) >= 2 THEN max(overall) - min(overall) <= 0.05 * max(overall) END AS consistent
FROM s GROUP BY conversation_id HAVING count(*) > 1
