SELECT feature, count(*) AS n_runs, count(*) FILTER (coefficient > 0) AS n_positive,
       count(*) FILTER (coefficient < 0) AS n_negative,
       (n_positive + n_negative) / n_runs AS selected_share,
       median(nullif(coefficient, 0)) AS median_coefficient, avg(importance) AS mean_importance
FROM (SELECT * FROM run_feature QUALIFY slot = min(slot) OVER (PARTITION BY run_id, feature))
GROUP BY feature
