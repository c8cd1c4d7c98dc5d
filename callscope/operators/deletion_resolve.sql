-- Calls and files to purge for the 20 smallest customer ids.
WITH c AS (SELECT DISTINCT customer_id FROM call_metadata WHERE customer_id IS NOT NULL ORDER BY customer_id LIMIT 20)
SELECT c.customer_id, count(DISTINCT nullif(lower(trim(m.conversation_id)), '')) AS calls, count(DISTINCT m.file_uri) AS files
FROM c JOIN call_metadata m USING (customer_id) GROUP BY 1
