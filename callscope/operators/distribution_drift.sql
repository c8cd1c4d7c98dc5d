-- Week-over-week total-variation distance of call-type shares.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY analyzed_at DESC, analysis_id DESC) AS rn
                               FROM coach_analyses) WHERE rn = 1),
c AS (SELECT CAST(date_trunc('week', CAST(analyzed_at AS DATE)) AS DATE) AS w, coalesce(call_type, 'unknown') AS t FROM latest),
n AS (SELECT w, t, count(*) AS k FROM c GROUP BY ALL),
s AS (SELECT w, t, k * 1.0 / sum(k) OVER (PARTITION BY w) AS share FROM n),
wk AS (SELECT DISTINCT w FROM c),
ty AS (SELECT DISTINCT t FROM c),
pairs AS (SELECT cur.w AS w, prev.w AS pw FROM wk cur JOIN wk prev ON prev.w = cur.w - INTERVAL 7 DAY),
x AS (SELECT pairs.w, sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS tv
      FROM pairs CROSS JOIN ty LEFT JOIN s a ON a.w = pairs.w AND a.t = ty.t LEFT JOIN s b ON b.w = pairs.pw AND b.t = ty.t
      GROUP BY pairs.w)
SELECT w AS week_start, tv, tv > 0.1 AS drift FROM x
