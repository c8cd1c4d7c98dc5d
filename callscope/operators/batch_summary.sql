-- Per day: end-to-end requests ok and failed with total cost, retrieval fallback rate, and mean overall of that day's coaching runs.
WITH l AS (SELECT DISTINCT * FROM component_logs),
r AS (SELECT CAST(logged_at AS DATE) AS day, count(*) FILTER (WHERE success) AS succeeded, count(*) FILTER (WHERE NOT success) AS failed,
             sum(total_cost_usd) AS total_cost_usd FROM l WHERE component = 'e2e' GROUP BY 1),
f AS (SELECT CAST(logged_at AS DATE) AS day, avg(CAST(coalesce(fallback_used, false) AS DOUBLE)) AS fallback_rate FROM l WHERE component = 'rag_retrieval' GROUP BY 1),
s AS (SELECT CAST(analyzed_at AS DATE) AS day,
             CASE WHEN empathy_score BETWEEN 1 AND 10 THEN empathy_score END AS e, CASE WHEN compliance_score BETWEEN 1 AND 10 THEN compliance_score END AS c,
             CASE WHEN resolution_score BETWEEN 1 AND 10 THEN resolution_score END AS r, CASE WHEN professionalism_score BETWEEN 1 AND 10 THEN professionalism_score END AS p,
             CASE WHEN de_escalation_score BETWEEN 1 AND 10 THEN de_escalation_score END AS d, CASE WHEN efficiency_score BETWEEN 1 AND 10 THEN efficiency_score END AS f
      FROM coach_analyses),
a AS (SELECT day, avg((25*e + 25*c + 20*r + 10*p + 10*d + 10*f) / 100.0) AS avg_overall, count(*) AS analyses FROM s GROUP BY 1)
SELECT coalesce(r.day, f.day, a.day) AS day, succeeded, failed, total_cost_usd, fallback_rate, avg_overall, analyses
FROM r FULL JOIN f ON r.day = f.day FULL JOIN a ON coalesce(r.day, f.day) = a.day
