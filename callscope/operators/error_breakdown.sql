-- Failed component calls by type and component with share of the day's errors.
WITH d AS (SELECT DISTINCT * FROM component_logs WHERE NOT success AND component <> 'e2e'),
g AS (SELECT CAST(logged_at AS DATE) AS day, error_type, component, count(*) AS errors FROM d GROUP BY ALL)
SELECT day, error_type, component, errors, errors * 1.0 / sum(errors) OVER (PARTITION BY day) AS share FROM g
