-- Per day and component: counts, success rate and exact latency percentiles.
WITH d AS (SELECT DISTINCT * FROM component_logs),
r AS (SELECT CAST(logged_at AS DATE) AS day, component, success, duration_ms,
             row_number() OVER (PARTITION BY CAST(logged_at AS DATE), component ORDER BY duration_ms) - 1 AS i,
             count(*) OVER (PARTITION BY CAST(logged_at AS DATE), component) AS n
      FROM d)
SELECT day, component, count(*) AS calls, count(*) FILTER (WHERE success) AS success_count,
       count(*) - count(*) FILTER (WHERE success) AS error_count,
       count(*) FILTER (WHERE success) * 1.0 / count(*) AS success_rate,
       CAST(floor((max(duration_ms) FILTER (WHERE i = (n - 1) // 2) + max(duration_ms) FILTER (WHERE i = n // 2)) / 2.0) AS BIGINT) AS p50_ms,
       CASE WHEN max(n) < 20 THEN max(duration_ms) ELSE max(duration_ms) FILTER (WHERE i = (95 * n) // 100) END AS p95_ms,
       CASE WHEN max(n) < 100 THEN max(duration_ms) ELSE max(duration_ms) FILTER (WHERE i = (99 * n) // 100) END AS p99_ms
FROM r GROUP BY day, component
