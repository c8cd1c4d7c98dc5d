-- Call-type share of each agent's Monday week over current runs.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1 AND agent_id IS NOT NULL),
c AS (SELECT agent_id, CAST(date_trunc('week', CAST(analyzed_at AS DATE)) AS DATE) AS week_start, coalesce(call_type, 'unknown') AS call_type, count(*) AS calls
      FROM latest GROUP BY ALL)
SELECT agent_id, week_start, call_type, calls, calls / sum(calls) OVER (PARTITION BY agent_id, week_start) AS share FROM c
