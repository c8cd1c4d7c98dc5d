-- Daily exporter counters from the component log: requests, tokens, micro-USD cost, errors and retrievals.
WITH l AS (SELECT DISTINCT * FROM component_logs),
b AS (SELECT *, CAST(logged_at AS DATE) AS day, coalesce(model, 'unknown') AS m,
             coalesce(lower(CAST(success AS VARCHAR)), 'unknown') AS s, coalesce(lower(CAST(fallback_used AS VARCHAR)), 'unknown') AS fb FROM l),
e AS (
  SELECT day, 'requests' AS metric, 'success=' || s AS labels, 1 AS value FROM b WHERE component = 'e2e'
  UNION ALL SELECT day, 'tokens', 'type=input,model=' || m, coalesce(input_tokens, 0) FROM b WHERE component = 'model_call'
  UNION ALL SELECT day, 'tokens', 'type=output,model=' || m, coalesce(output_tokens, 0) FROM b WHERE component = 'model_call'
  UNION ALL SELECT day, 'cost_micro_usd', 'model=' || m, CAST(floor(coalesce(cost_usd, 0.0) * 1000000) AS BIGINT) FROM b WHERE component = 'model_call'
  UNION ALL SELECT day, 'errors', 'error_type=' || coalesce(error_type, 'unknown') || ',component=' || component, 1 FROM b WHERE component <> 'e2e' AND NOT success
  UNION ALL SELECT day, 'rag_requests', 'success=' || s || ',fallback_used=' || fb || ',docs=' || CAST(least(coalesce(docs_retrieved, 0), 10) AS VARCHAR), 1
            FROM b WHERE component = 'rag_retrieval')
SELECT day, metric, labels, CAST(sum(value) AS BIGINT) AS value FROM e GROUP BY ALL
