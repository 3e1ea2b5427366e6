WITH records AS (SELECT DISTINCT * FROM collision_update),
variables AS (SELECT update_id AS id, * FROM ({{record_variables}}))
SELECT update_id, collision_index, 1 / (1 + exp(-any_value(log_odds))) AS predicted_proba_fatal,
       (any_value(log_odds) > 0)::INTEGER AS predicted_class
FROM ({{newest_lasso_terms}}) JOIN records ON update_id = id
GROUP BY update_id, collision_index
