-- Model-call cost from tokens and the price table.
WITH d AS (SELECT DISTINCT * FROM component_logs WHERE component = 'model_call'),
p AS (SELECT * FROM (VALUES ('flash', 0.075, 0.30), ('pro', 1.25, 5.00), ('flash-lite', 0.04, 0.15)) t(model, i, o))
SELECT d.request_id, d.logged_at, d.model,
       (coalesce(d.input_tokens, 0) * coalesce(p.i, 0.10) + coalesce(d.output_tokens, 0) * coalesce(p.o, 0.40)) / 1e6 AS cost,
       p.model IS NULL AS default_price
FROM d LEFT JOIN p ON p.model = d.model
