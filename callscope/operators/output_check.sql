-- Output format issues.
WITH o AS (SELECT output_id, output, regexp_replace(output, '\s+$', '') AS rs, regexp_matches(output, '^\s*$') AS blank FROM eval_outputs WHERE output IS NOT NULL)
SELECT output_id,
       list_sort(list_filter([CASE WHEN length(output) > 2000 THEN 'too_long' END, CASE WHEN blank THEN 'blank' END,
          CASE WHEN NOT blank AND NOT (rs LIKE '%...') AND NOT regexp_matches(rs, '[.!?"'']$') THEN 'truncated' END], lambda x: x IS NOT NULL)) AS issues,
       NOT (length(output) > 2000 OR blank OR (NOT blank AND NOT (rs LIKE '%...') AND NOT regexp_matches(rs, '[.!?"'']$'))) AS ok
FROM o
