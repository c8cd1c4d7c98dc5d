-- Distinct (landing date, conversation) pairs from object paths.
WITH p AS (SELECT string_split(regexp_extract(object_uri, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1), '/') AS s FROM file_landings
           WHERE regexp_extract(object_uri, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1) <> '')
SELECT CAST(try_strptime(s[2], '%Y-%m-%d') AS DATE) AS landing_date, s[3] AS conversation_id, count(DISTINCT s[4]) AS file_count
FROM p WHERE len(s) = 4 AND try_strptime(s[2], '%Y-%m-%d') IS NOT NULL GROUP BY ALL
