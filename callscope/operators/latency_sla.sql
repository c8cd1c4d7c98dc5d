-- Latency service level per run and model version.
SELECT run_id, model_version, max(latency_ms) AS max_ms, avg(latency_ms) AS mean_ms,
       count(*) FILTER (WHERE latency_ms >= 2000) AS breaches, max(latency_ms) < 2000 AND avg(latency_ms) < 2000 AS sla_met
FROM eval_outputs GROUP BY ALL
