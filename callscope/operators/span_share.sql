-- Component share of the request's end-to-end duration.
WITH d AS (SELECT DISTINCT * FROM component_logs),
e AS (SELECT request_id, max(duration_ms) AS total FROM d WHERE component = 'e2e' GROUP BY 1 HAVING count(*) = 1 AND max(duration_ms) > 0),
c AS (SELECT request_id, component, sum(duration_ms) AS duration_ms FROM d WHERE component <> 'e2e' GROUP BY ALL)
SELECT c.request_id, c.component, CAST(c.duration_ms AS BIGINT) AS duration_ms, c.duration_ms * 1.0 / e.total AS share,
       row_number() OVER (PARTITION BY c.request_id ORDER BY c.duration_ms DESC NULLS LAST, c.component ASC) = 1 AS bottleneck
FROM c JOIN e USING (request_id)
