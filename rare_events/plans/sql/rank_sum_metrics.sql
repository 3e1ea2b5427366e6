-- Metrics per `grp` of `scored`, with the AUC from the positives' rank sum.
SELECT grp, count(*) AS n_rows, sum(actual)::BIGINT AS n_fatal,
       avg((actual = (score > 0.5)::INTEGER)::INTEGER) AS accuracy,
       coalesce(avg((score > 0.5)::INTEGER) FILTER (actual = 1), 0) AS recall_fatal,
       (sum(mid_rank * actual) - n_fatal * (n_fatal + 1) / 2)
           / nullif(n_fatal * (n_rows - n_fatal), 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY grp ORDER BY score)
              + (count(*) OVER (PARTITION BY grp, score) - 1) / 2 AS mid_rank
    FROM scored
)
GROUP BY grp
