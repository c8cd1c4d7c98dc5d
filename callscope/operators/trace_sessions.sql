-- Requests grouped into sessions split by more than 30 idle minutes.
WITH r AS (SELECT conversation_id, request_id, min(logged_at) AS t FROM component_logs GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM r
      WINDOW w AS (PARTITION BY conversation_id ORDER BY t, request_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY conversation_id ORDER BY t, request_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT conversation_id, min(t) AS session_start, max(t) AS session_end, count(*) AS requests FROM s GROUP BY conversation_id, sid
