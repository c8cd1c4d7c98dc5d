-- Customer sentiment journey per call.
WITH l AS (SELECT conversation_id, arg_min(per_turn_sentiments, (-epoch_us(analysis_completed_at), ci_conversation_name)) AS s
           FROM call_insights GROUP BY 1),
x AS (SELECT conversation_id, list_sort(list_transform(list_filter(coalesce(s, []), lambda e: e.score <> 0),
                                                       lambda e: {'turn_index': e.turn_index, 'score': e.score})) AS s FROM l),
p AS (SELECT conversation_id, s,
        (SELECT min(b.turn_index) FROM unnest(s) AS u(b)
         WHERE b.score > 0 AND EXISTS (SELECT 1 FROM unnest(s) AS v(a) WHERE a.score < 0 AND (a.turn_index, a.score) < (b.turn_index, b.score))) AS fp
      FROM x)
SELECT conversation_id,
       CASE WHEN len(s) > 0 THEN s[1].score END AS start_score,
       CASE WHEN len(s) > 0 THEN s[len(s)].score END AS end_score,
       CASE WHEN len(s) > 0 THEN printf('%.1f -> %.1f', s[1].score, s[len(s)].score) END AS journey,
       CASE WHEN len(s) > 0 THEN fp END AS first_positive_turn
FROM p
