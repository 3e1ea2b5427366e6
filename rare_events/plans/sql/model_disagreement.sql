SELECT run_id, actual, (lasso > 0.5)::INTEGER AS lasso_class,
       (forest > 0.5)::INTEGER AS forest_class, count(*) AS n_collisions,
       avg(abs(lasso - forest)) AS mean_score_gap
FROM ({{paired_scores}})
GROUP BY ALL
