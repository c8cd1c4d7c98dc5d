-- Fixed-bound latency buckets; null upper bound is overflow.
WITH d AS (SELECT DISTINCT * FROM component_logs WHERE duration_ms IS NOT NULL),
b AS (SELECT component,
        CASE WHEN component = 'e2e' THEN
          (SELECT min(x) FROM unnest([1000, 5000, 10000, 15000, 20000, 30000, 45000, 60000, 90000, 120000]) t(x) WHERE x >= duration_ms)
        ELSE
          (SELECT min(x) FROM unnest([100, 250, 500, 1000, 2500, 5000, 10000, 30000]) t(x) WHERE x >= duration_ms)
        END AS upper_ms FROM d)
SELECT component, CAST(upper_ms AS BIGINT) AS upper_ms, count(*) AS count FROM b GROUP BY ALL
