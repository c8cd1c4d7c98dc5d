-- Per agent: calls, averages, breaches, distinct issues and issue mentions over current runs.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1 AND agent_id IS NOT NULL),
s AS (SELECT agent_id, conversation_id, issue_types, CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END AS e, CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END AS c,
            CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END AS r, CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END AS p,
            CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END AS d, CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END AS f FROM latest),
b AS (SELECT conversation_id, count(*) FILTER (WHERE x LIKE 'THREAT\_%' ESCAPE '\' OR x LIKE 'MISSING\_%' ESCAPE '\' OR x = 'HARASSMENT') AS nb,
             count(x) AS nm
      FROM (SELECT conversation_id, unnest(issue_types) AS x FROM latest) GROUP BY ALL),
i AS (SELECT agent_id, list_sort(list_distinct(list(x))) AS issue_types
      FROM (SELECT agent_id, unnest(issue_types) AS x FROM latest) WHERE x IS NOT NULL GROUP BY ALL)
SELECT s.agent_id, count(*) AS calls, avg(e) AS avg_empathy, avg(c) AS avg_compliance,
       avg((25*e + 25*c + 20*r + 10*p + 10*d + 10*f) / 100.0) AS avg_overall,
       CAST(coalesce(sum(b.nb), 0) AS BIGINT) AS breaches,
       coalesce(any_value(i.issue_types), []::VARCHAR[]) AS issue_types,
       CAST(coalesce(sum(b.nm), 0) AS BIGINT) AS issue_mentions
FROM s LEFT JOIN b USING (conversation_id) LEFT JOIN i USING (agent_id) GROUP BY s.agent_id
