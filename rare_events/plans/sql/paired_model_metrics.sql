-- The columns of the final comparison that do not depend on random draws.
WITH scored AS (
    SELECT {'run_id': run_id, 'model': model} AS grp, actual, score
    FROM ({{paired_scores}}) UNPIVOT (score FOR model IN (lasso, forest))
), measured AS (
    SELECT unnest(grp), * FROM ({{rank_sum_metrics}})
)
SELECT run_id, l.n_rows AS test_rows, l.n_fatal AS test_fatal,
       1 - l.n_fatal / l.n_rows AS majority_accuracy,
       l.accuracy AS lasso_accuracy, l.recall_fatal AS lasso_recall, l.roc_auc AS lasso_auc,
       f.accuracy AS forest_accuracy, f.recall_fatal AS forest_recall, f.roc_auc AS forest_auc
FROM measured AS l JOIN measured AS f USING (run_id)
WHERE l.model = 'lasso' AND f.model = 'forest' AND run_id IN (SELECT run_id FROM analysis_run)
