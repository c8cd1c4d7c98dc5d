-- Distinct (day, agent) pairs with at least one analysis run.
SELECT DISTINCT CAST(analyzed_at AS DATE) AS day, agent_id FROM coach_analyses WHERE agent_id IS NOT NULL
