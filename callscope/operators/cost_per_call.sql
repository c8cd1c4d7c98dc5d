-- Model cost per conversation and day against a 0.10 USD per request budget.
WITH d AS (SELECT DISTINCT * FROM component_logs),
p AS (SELECT * FROM (VALUES ('flash', 0.075, 0.30), ('pro', 1.25, 5.00), ('flash-lite', 0.04, 0.15)) t(model, i, o)),
c AS (SELECT conversation_id, CAST(logged_at AS DATE) AS day,
             sum((coalesce(input_tokens, 0) * coalesce(p.i, 0.10) + coalesce(output_tokens, 0) * coalesce(p.o, 0.40)) / 1e6) AS cost
      FROM d LEFT JOIN p USING (model) WHERE component = 'model_call' GROUP BY ALL),
r AS (SELECT conversation_id, CAST(logged_at AS DATE) AS day, count(DISTINCT request_id) AS requests FROM d GROUP BY ALL)
SELECT r.conversation_id, r.day, r.requests, coalesce(c.cost, 0.0) AS cost, coalesce(c.cost, 0.0) > 0.10 * r.requests AS over_budget
FROM r LEFT JOIN c USING (conversation_id, day)
