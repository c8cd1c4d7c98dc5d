-- Evidence issue counts by severity per agent-day.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                 FROM coach_analyses) WHERE rn = 1),
a AS (SELECT agent_id, CAST(analyzed_at AS DATE) AS day, unnest(assessments) AS a FROM latest),
e AS (SELECT agent_id, day, unnest(a.evidence) AS e FROM a)
SELECT agent_id, day, e.issue_type AS issue_type, count(*) AS count,
       count(*) FILTER (WHERE e.severity = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE e.severity = 'HIGH') AS high,
       count(*) FILTER (WHERE e.severity = 'MEDIUM') AS medium,
       count(*) FILTER (WHERE e.severity = 'LOW') AS low
FROM e WHERE e.issue_type IS NOT NULL GROUP BY ALL
