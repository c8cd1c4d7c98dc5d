-- Each run beside the next run of the same call: overall scores, change and reason.
WITH s AS (SELECT analysis_id, conversation_id, analyzed_at, model_version, prompt_version, CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END AS e, CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END AS c,
            CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END AS r, CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END AS p,
            CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END AS d, CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END AS f FROM coach_analyses),
o AS (SELECT *, (25*e + 25*c + 20*r + 10*p + 10*d + 10*f) / 100.0 AS overall,
             lead(analysis_id) OVER (PARTITION BY conversation_id ORDER BY analyzed_at, analysis_id) AS next_id FROM s)
SELECT a.conversation_id, a.analysis_id AS old_analysis_id, b.analysis_id AS new_analysis_id, a.overall AS old_overall, b.overall AS new_overall,
       b.overall - a.overall AS change,
       CASE WHEN a.model_version IS DISTINCT FROM b.model_version THEN 'model_change'
            WHEN a.prompt_version IS DISTINCT FROM b.prompt_version THEN 'prompt_change' ELSE 'rerun' END AS reason
FROM o a JOIN o b ON b.analysis_id = a.next_id
