-- Best and worst call per agent-day as example records.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1),
c AS (SELECT agent_id, CAST(analyzed_at AS DATE) AS day, conversation_id,
        (CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END * 25
         + CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END * 25
         + CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END * 20
         + CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END * 10
         + CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END * 10
         + CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END * 10) / 100.0 AS overall,
        coalesce(CASE WHEN trim(situation_summary) <> '' THEN situation_summary END,
                 CASE WHEN trim(call_type) <> '' THEN call_type END, 'Call') AS headline,
        key_moment.quote AS key_quote
      FROM latest),
r AS (SELECT *, row_number() OVER (PARTITION BY agent_id, day ORDER BY overall DESC, conversation_id) AS b,
               row_number() OVER (PARTITION BY agent_id, day ORDER BY overall ASC, conversation_id) AS w
      FROM c WHERE overall IS NOT NULL)
SELECT agent_id, day, 'best' AS example_type, conversation_id, overall, headline, key_quote FROM r WHERE b = 1
UNION ALL
SELECT agent_id, day, 'worst', conversation_id, overall, headline, key_quote FROM r WHERE w = 1
