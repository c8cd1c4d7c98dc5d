-- Next analysis of the same call.
SELECT analysis_id, conversation_id,
       lead(analysis_id) OVER w AS superseded_by,
       lead(analyzed_at) OVER w AS superseded_at
FROM coach_analyses
WINDOW w AS (PARTITION BY conversation_id ORDER BY analyzed_at, analysis_id)
