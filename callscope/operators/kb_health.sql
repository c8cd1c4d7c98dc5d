-- Retrieval health per day.
WITH d AS (SELECT *, CAST(retrieved_at AS DATE) AS day FROM retrieval_log),
r AS (SELECT day, latency_ms, row_number() OVER (PARTITION BY day ORDER BY latency_ms) - 1 AS i, count(*) OVER (PARTITION BY day) AS n FROM d),
p AS (SELECT day, CASE WHEN max(n) < 20 THEN max(latency_ms) ELSE max(latency_ms) FILTER (WHERE i = (95 * n) // 100) END AS p95 FROM r GROUP BY 1),
rel AS (SELECT day, avg(h.relevance_score) AS avg_relevance FROM (SELECT day, unnest(retrieved_docs) AS h FROM d) GROUP BY 1),
b AS (SELECT day, count(*) AS retrievals, count(*) FILTER (WHERE coalesce(len(retrieved_docs), 0) = 0) * 1.0 / count(*) AS empty_share FROM d GROUP BY 1)
SELECT b.day, retrievals, empty_share, avg_relevance, p.p95 AS p95_latency_ms,
       avg_relevance < 0.7 AS relevance_alert, p.p95 > 500 AS latency_alert
FROM b LEFT JOIN rel USING (day) LEFT JOIN p USING (day)
