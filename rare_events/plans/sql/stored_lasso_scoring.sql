WITH variables AS (SELECT collision_index AS id, * FROM ({{collision_variables}}))
SELECT id AS collision_index, run_id, 1 / (1 + exp(-any_value(log_odds))) AS predicted_proba_fatal,
       (any_value(log_odds) > 0)::INTEGER AS predicted_class
FROM ({{newest_lasso_terms}})
GROUP BY id, run_id
