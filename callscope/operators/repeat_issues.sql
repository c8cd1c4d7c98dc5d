-- Per agent-week: distinct issues, those also present the previous calendar week, and the repeat rate.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1 AND agent_id IS NOT NULL),
wi AS (SELECT DISTINCT agent_id, CAST(date_trunc('week', CAST(analyzed_at AS DATE)) AS DATE) AS week_start, unnest(issue_types) AS issue FROM latest),
w AS (SELECT * FROM wi WHERE issue IS NOT NULL),
j AS (SELECT w.*, p.issue IS NOT NULL AS seen FROM w LEFT JOIN w p ON p.agent_id = w.agent_id AND p.issue = w.issue AND p.week_start = w.week_start - INTERVAL 7 DAY)
SELECT agent_id, week_start, count(*) AS issues, count(*) FILTER (WHERE seen) AS repeated,
       coalesce(list_sort(list(issue) FILTER (WHERE seen)), []::VARCHAR[]) AS repeated_issues,
       count(*) FILTER (WHERE seen) / count(*) AS repeat_rate
FROM j GROUP BY agent_id, week_start
