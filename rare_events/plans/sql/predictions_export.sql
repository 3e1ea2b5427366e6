SELECT run_id, model, collision_index, actual, predicted AS predicted_class,
       score AS predicted_proba_fatal
FROM ({{scored_outcomes}})
