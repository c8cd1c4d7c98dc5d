-- Top 20 documents by retrievals over the last 30 days of the log.
WITH m AS (SELECT max(retrieved_at) AS t FROM retrieval_log),
h AS (SELECT unnest(retrieved_docs) AS h FROM retrieval_log, m WHERE retrieved_at >= m.t - INTERVAL 30 DAY AND retrieved_at <= m.t),
g AS (SELECT h.doc_id AS doc_id, count(*) AS retrievals, avg(h.relevance_score) AS avg_relevance FROM h WHERE h.doc_id IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY retrievals DESC, doc_id ASC) AS rank, doc_id, retrievals, avg_relevance
FROM g QUALIFY rank <= 20
