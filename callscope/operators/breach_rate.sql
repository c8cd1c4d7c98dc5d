-- Per day: calls, breaching issues and breaches per 1000 calls over current runs.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1 AND agent_id IS NOT NULL),
b AS (SELECT conversation_id, len(list_filter(coalesce(issue_types, []), lambda x: x LIKE 'THREAT\_%' ESCAPE '\' OR x LIKE 'MISSING\_%' ESCAPE '\' OR x = 'HARASSMENT')) AS nb,
             CAST(analyzed_at AS DATE) AS day FROM latest)
SELECT day, count(*) AS calls, CAST(sum(nb) AS BIGINT) AS breaches, sum(nb) * 1000.0 / count(*) AS per_1000_calls FROM b GROUP BY day
