-- Five most frequent strengths per agent-week.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                 FROM coach_analyses) WHERE rn = 1),
s AS (SELECT agent_id, CAST(date_trunc('week', CAST(analyzed_at AS DATE)) AS DATE) AS week_start, unnest(strengths) AS strength FROM latest),
c AS (SELECT agent_id, week_start, strength, count(*) AS n FROM s WHERE strength IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY agent_id, week_start ORDER BY n DESC, strength ASC) AS rk FROM c)
SELECT agent_id, week_start, list(strength ORDER BY rk) AS top_strengths FROM r WHERE rk <= 5 GROUP BY ALL
