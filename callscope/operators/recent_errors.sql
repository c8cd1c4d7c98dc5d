-- Last ten error lines per day.
WITH d AS (SELECT DISTINCT * FROM component_logs WHERE severity = 'ERROR'),
r AS (SELECT *, CAST(logged_at AS DATE) AS day,
        row_number() OVER (PARTITION BY CAST(logged_at AS DATE) ORDER BY logged_at DESC, request_id ASC, component ASC) AS rank FROM d)
SELECT day, rank, request_id, component, error_type, split_part(error, chr(10), 1) AS error_first_line FROM r WHERE rank <= 10
