-- Daily tokens and model cost, end-to-end totals kept apart.
WITH d AS (SELECT DISTINCT * FROM component_logs)
SELECT CAST(logged_at AS DATE) AS day, count(DISTINCT request_id) AS requests,
       CAST(coalesce(sum(coalesce(input_tokens, 0)) FILTER (WHERE component <> 'e2e'), 0) AS BIGINT) AS input_tokens,
       CAST(coalesce(sum(coalesce(output_tokens, 0)) FILTER (WHERE component <> 'e2e'), 0) AS BIGINT) AS output_tokens,
       sum(cost_usd) FILTER (WHERE component <> 'e2e') AS model_cost_usd,
       sum(total_cost_usd) FILTER (WHERE component = 'e2e') AS e2e_cost_usd
FROM d GROUP BY 1
