-- Analyses per day, per-hour rate, lower-median delay from call end and fresh share.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1),
m AS (SELECT nullif(lower(trim(conversation_id)), '') AS k, arg_max(ended_at, file_uri) AS ended_at FROM call_metadata
      WHERE nullif(lower(trim(conversation_id)), '') IS NOT NULL GROUP BY 1),
j AS (SELECT CAST(l.analyzed_at AS DATE) AS day, CAST(floor((epoch_us(l.analyzed_at) - epoch_us(m.ended_at)) / 1000000.0) AS BIGINT) AS d
      FROM latest l JOIN m ON m.k = l.conversation_id WHERE m.ended_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY d) - 1 AS i, count(*) OVER (PARTITION BY day) AS n FROM j)
SELECT day, count(*) AS analyses, count(*) / 24.0 AS per_hour, max(d) FILTER (WHERE i = (n - 1) // 2) AS median_delay_s,
       count(*) FILTER (WHERE d < 86400) * 1.0 / count(*) AS fresh_share
FROM r GROUP BY 1
