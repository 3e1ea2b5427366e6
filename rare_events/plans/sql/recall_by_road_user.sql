WITH road_users AS (
    SELECT collision_index, 'vehicle_type' AS group_name, vehicle_type AS group_code FROM vehicle
    UNION
    SELECT collision_index, 'casualty_class', casualty_class FROM casualty
)
SELECT run_id, model, group_name, group_code, count(*) AS n_rows, sum(actual)::BIGINT AS n_fatal,
       count(*) FILTER (actual > predicted) AS n_missed,
       (n_fatal - n_missed) / greatest(n_fatal, 1) AS recall_fatal
FROM ({{scored_outcomes}}) JOIN road_users USING (collision_index)
WHERE group_code IS NOT NULL
GROUP BY run_id, model, group_name, group_code
