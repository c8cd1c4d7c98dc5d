-- Failed requests per conversation: recovered, dead-lettered or pending.
WITH e AS (SELECT DISTINCT * FROM component_logs WHERE component = 'e2e'),
o AS (SELECT conversation_id, success, row_number() OVER (PARTITION BY conversation_id ORDER BY logged_at, request_id) AS i FROM e),
s AS (SELECT conversation_id, min(i) FILTER (WHERE success) AS first_ok, max(i) FILTER (WHERE success) AS last_ok,
             min(i) FILTER (WHERE NOT success) AS first_fail FROM o GROUP BY 1),
f AS (SELECT o.conversation_id, count(*) FILTER (WHERE NOT o.success AND (s.first_ok IS NULL OR o.i < s.first_ok)) AS failures
      FROM o JOIN s USING (conversation_id) GROUP BY 1)
SELECT s.conversation_id, f.failures,
       CASE WHEN s.last_ok IS NOT NULL AND s.first_fail < s.last_ok THEN 'recovered'
            WHEN s.last_ok IS NULL AND f.failures >= 3 THEN 'dead_letter' ELSE 'pending' END AS outcome
FROM s JOIN f USING (conversation_id) WHERE s.first_fail IS NOT NULL
