-- Issues present on at least three active days of an agent's week.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1),
c AS (SELECT agent_id, CAST(analyzed_at AS DATE) AS day, CAST(date_trunc('week', CAST(analyzed_at AS DATE)) AS DATE) AS week_start, issue_types FROM latest),
a AS (SELECT agent_id, week_start, count(DISTINCT day) AS active_days FROM c GROUP BY ALL),
i AS (SELECT agent_id, week_start, issue, count(DISTINCT day) AS days_present
      FROM (SELECT agent_id, week_start, day, unnest(issue_types) AS issue FROM c) WHERE issue IS NOT NULL GROUP BY ALL)
SELECT i.agent_id, i.week_start, i.issue, i.days_present, a.active_days FROM i JOIN a USING (agent_id, week_start) WHERE days_present >= 3
