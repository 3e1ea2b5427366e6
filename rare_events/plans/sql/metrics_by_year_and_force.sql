WITH scored AS (
    SELECT {'run_id': run_id, 'model': model, 'slice_name': name,
            'slice_value': coalesce(code::VARCHAR, 'missing')} AS grp,
           actual, score
    FROM ({{scored_outcomes}})
    UNPIVOT INCLUDE NULLS (code FOR name IN (collision_year AS year, police_force AS force))
)
SELECT unnest(grp), n_rows, n_fatal, accuracy, recall_fatal, roc_auc
FROM ({{rank_sum_metrics}})
