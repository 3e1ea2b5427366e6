WITH summarised AS (
    SELECT run_id, model, candidate_no, list_avg(recalls) AS mean_recall,
           list_min(recalls) AS worst_recall, list_max(recalls) AS best_recall
    FROM (
        SELECT *, if(list_count(fold_recalls) = len(fold_recalls), fold_recalls, NULL) AS recalls
        FROM search_candidate
    )
), ranked AS (
    SELECT *,
           if(mean_recall IS NULL, NULL, (
               SELECT 1 + count(*)
               FROM summarised AS rival
               WHERE rival.run_id = own.run_id AND rival.model = own.model
                 AND rival.mean_recall - own.mean_recall > 1e-12
           ))::INTEGER AS recall_rank
    FROM summarised AS own
)
SELECT *,
       coalesce(
           candidate_no = min(if(recall_rank = 1, candidate_no, NULL))
               OVER (PARTITION BY run_id, model),
           false) AS chosen
FROM ranked
