-- Runs of at least ten consecutive minutes with e2e success share below 90 %.
WITH e AS (SELECT DISTINCT * FROM component_logs WHERE component = 'e2e'),
m AS (SELECT date_trunc('minute', logged_at) AS minute, count(*) AS n, count(*) FILTER (WHERE success) AS ok FROM e GROUP BY 1),
b AS (SELECT minute, CAST(epoch(minute) // 60 AS BIGINT) AS idx FROM m WHERE ok * 1.0 / n < 0.9),
g AS (SELECT *, idx - row_number() OVER (ORDER BY idx) AS grp FROM b)
SELECT min(minute) AS start_minute, max(minute) AS end_minute, count(*) AS minutes FROM g GROUP BY grp HAVING count(*) >= 10
