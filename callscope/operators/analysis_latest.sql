-- Current analysis flag and run count per analysis row.
SELECT analysis_id, conversation_id,
       row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) = 1 AS is_current,
       count(*) OVER (PARTITION BY conversation_id) AS runs
FROM coach_analyses
