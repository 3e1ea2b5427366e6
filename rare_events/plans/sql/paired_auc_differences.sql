-- Placements from setting every fatal collision of a run against every other one.
WITH pairs AS ({{paired_scores}}),
placed AS (
    SELECT own.run_id, own.actual,
           avg(1 + sign(own.lasso - other.lasso) * (own.actual - other.actual)) / 2 AS lasso,
           avg(1 + sign(own.forest - other.forest) * (own.actual - other.actual)) / 2 AS forest
    FROM pairs AS own
    LEFT JOIN pairs AS other ON own.run_id = other.run_id AND own.actual = 1 - other.actual
    GROUP BY own.run_id, own.collision_index, own.actual
)
SELECT run_id, count(*) AS n_pairs, sum(actual)::BIGINT AS n_fatal,
       avg(lasso) FILTER (actual = 1) AS lasso_auc,
       avg(forest) FILTER (actual = 1) AS forest_auc,
       lasso_auc - forest_auc AS auc_difference,
       sqrt(var_samp(lasso - forest) FILTER (actual = 1) / n_fatal
            + var_samp(lasso - forest) FILTER (actual = 0) / (n_pairs - n_fatal)) AS standard_error,
       if(standard_error >= 1e-12, auc_difference / standard_error, NULL) AS z_score
FROM placed
GROUP BY run_id
