WITH scored AS (
    SELECT {'run_id': run_id, 'model': model} AS grp, actual, score FROM ({{scored_outcomes}})
), winners AS (
    SELECT *
    FROM ({{candidate_ranking}}) JOIN search_candidate USING (run_id, model, candidate_no)
    WHERE chosen
)
SELECT run_id, model, n_rows AS test_rows, accuracy AS test_accuracy,
       recall_fatal AS test_recall_fatal, roc_auc AS test_roc_auc, mean_recall AS best_cv_recall,
       params.c AS best_c, params.max_depth AS best_max_depth,
       params.min_samples_leaf AS best_min_samples_leaf, params.n_estimators AS best_n_estimators
FROM (SELECT unnest(grp), * FROM ({{rank_sum_metrics}})) LEFT JOIN winners USING (run_id, model)
