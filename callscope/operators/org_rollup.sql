-- Daily calls and average overall at team, site, business line and total level.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1),
m AS (SELECT lower(trim(conversation_id)) AS k, arg_max(site, file_uri) AS site FROM call_metadata
      WHERE nullif(lower(trim(conversation_id)), '') IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(l.analyzed_at AS DATE) AS day, l.team, m.site, l.business_line,
        (CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END * 25
         + CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END * 25
         + CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END * 20
         + CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END * 10
         + CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END * 10
         + CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END * 10) / 100.0 AS overall
      FROM latest l LEFT JOIN m ON m.k = l.conversation_id)
SELECT 'team' AS level, team AS value, day, count(*) AS calls, avg(overall) AS avg_overall FROM c GROUP BY team, day
UNION ALL SELECT 'site', site, day, count(*), avg(overall) FROM c GROUP BY site, day
UNION ALL SELECT 'business_line', business_line, day, count(*), avg(overall) FROM c GROUP BY business_line, day
UNION ALL SELECT 'all', 'all', day, count(*), avg(overall) FROM c GROUP BY day
