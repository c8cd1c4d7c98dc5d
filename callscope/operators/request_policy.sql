-- Admission of evaluation requests.
SELECT o.output_id, length(c.prompt) AS prompt_chars,
       coalesce(length(c.prompt) <= 4000, true) AND coalesce(o.max_tokens <= 500, true) AS allowed,
       CASE WHEN length(c.prompt) > 4000 THEN 'prompt_too_long' WHEN o.max_tokens > 500 THEN 'max_tokens_too_high' END AS reason
FROM eval_outputs o JOIN golden_cases c USING (case_id)
