WITH latest AS (
    SELECT run_id, model, collision_index, actual, arg_max(score, score_id) AS score
    FROM ({{scored_outcomes}})
    GROUP BY ALL
)
SELECT run_id, collision_index, actual, lasso.score AS lasso, forest.score AS forest
FROM latest AS lasso JOIN latest AS forest USING (run_id, collision_index, actual)
WHERE lasso.model = 'Lasso Logistic Regression' AND forest.model = 'Random Forest'
