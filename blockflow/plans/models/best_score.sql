SELECT run_id, max(score) FILTER (NOT isnan(score)) AS best_score,
    count(*) FILTER (NOT isnan(score)) AS scores
FROM model_scores
GROUP BY run_id
