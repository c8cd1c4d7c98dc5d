-- Helpfulness and adoption per expert.
SELECT expert_id, count(*) AS reviews, avg(helpful_rating) AS avg_helpful,
       count(*) FILTER (WHERE will_apply) * 1.0 / nullif(count(will_apply), 0) AS adoption_rate
FROM expert_reviews GROUP BY 1
