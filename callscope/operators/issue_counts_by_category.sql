-- Coaching points of current runs per agent-day, by the first category word they mention.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1 AND agent_id IS NOT NULL),
p AS (SELECT agent_id, CAST(analyzed_at AS DATE) AS day, unnest(coaching_points) AS point FROM latest)
SELECT agent_id, day,
       CASE WHEN lower(point) LIKE '%compliance%' THEN 'compliance' WHEN lower(point) LIKE '%empathy%' THEN 'empathy'
            WHEN lower(point) LIKE '%efficiency%' THEN 'efficiency' WHEN lower(point) LIKE '%resolution%' THEN 'resolution' ELSE 'other' END AS category,
       count(*) AS point_count
FROM p WHERE point IS NOT NULL GROUP BY ALL
