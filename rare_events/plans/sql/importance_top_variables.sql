WITH sums AS (
    SELECT run_id, variable AS original_feature, sum(importance) AS importance,
           count(*)::INTEGER AS n_features
    FROM ({{archived_variables}})
    GROUP BY run_id, variable
)
SELECT *,
       row_number() OVER (
           PARTITION BY run_id ORDER BY round(importance, 10) DESC, original_feature
       )::INTEGER AS importance_rank
FROM sums
QUALIFY importance_rank <= 20
