-- Cosine of letter-presence vectors between output and expected text.
WITH j AS (SELECT o.output_id, lower(o.output) AS a, lower(coalesce(c.expected, '')) AS b
           FROM eval_outputs o JOIN golden_cases c USING (case_id) WHERE c.eval_method = 'semantic' AND o.output IS NOT NULL),
v AS (SELECT output_id,
        len(list_filter(range(97, 123), lambda i: contains(a, chr(CAST(i AS INTEGER))))) AS na,
        len(list_filter(range(97, 123), lambda i: contains(b, chr(CAST(i AS INTEGER))))) AS nb,
        len(list_filter(range(97, 123), lambda i: contains(a, chr(CAST(i AS INTEGER))) AND contains(b, chr(CAST(i AS INTEGER))))) AS dot FROM j)
SELECT output_id, CASE WHEN na = 0 OR nb = 0 THEN 0.0 ELSE dot / sqrt(na * nb) END AS score,
       CASE WHEN na = 0 OR nb = 0 THEN 0.0 ELSE dot / sqrt(na * nb) END >= 0.8 AS passed FROM v
