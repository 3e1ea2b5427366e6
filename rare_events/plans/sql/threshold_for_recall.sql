WITH points AS (
    SELECT *, max(true_positives) OVER (PARTITION BY run_id, model) AS n_fatal
    FROM ({{roc_curve}})
)
SELECT run_id, model, target_percent, threshold, true_positives, false_positives,
       true_positive_rate AS recall_fatal, coalesce(false_positive_rate, 0) AS false_positive_rate
FROM (SELECT *, unnest([50, 80, 90, 95]) AS target_percent FROM points)
WHERE n_fatal > 0 AND 100 * true_positives >= target_percent * n_fatal
QUALIFY threshold = max(threshold) OVER (PARTITION BY run_id, model, target_percent)
