-- Retrieval hits packed into 8000 characters per conversation.
WITH h AS (SELECT conversation_id, unnest(retrieved_docs) AS h FROM retrieval_log),
f AS (SELECT conversation_id, h.uuid AS uuid, h.relevance_score AS s, h.snippet AS snippet FROM h
      WHERE h.relevance_score IS NULL OR h.relevance_score >= 0.5),
b AS (SELECT conversation_id, uuid, arg_max({'s': s, 'snippet': snippet}, (s IS NOT NULL, s)) AS r FROM f GROUP BY ALL),
o AS (SELECT conversation_id, uuid, coalesce(length(r.snippet), 0) AS len,
        sum(coalesce(length(r.snippet), 0)) OVER (PARTITION BY conversation_id ORDER BY r.s IS NULL, r.s DESC, uuid
                                                   ROWS UNBOUNDED PRECEDING) AS run,
        row_number() OVER (PARTITION BY conversation_id ORDER BY r.s IS NULL, r.s DESC, uuid) AS pos
      FROM b)
SELECT conversation_id, coalesce(list(uuid ORDER BY pos) FILTER (WHERE run <= 8000), []) AS docs,
       CAST(coalesce(sum(len) FILTER (WHERE run <= 8000), 0) AS BIGINT) AS chars
FROM o GROUP BY 1
