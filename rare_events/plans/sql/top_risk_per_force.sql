SELECT run_id, model, police_force,
       row_number() OVER (
           PARTITION BY run_id, model, police_force ORDER BY max(score) DESC, collision_index
       )::INTEGER AS risk_rank,
       collision_index, max(score) AS score, collision_severity
FROM ({{scored_outcomes}})
WHERE actual = 0
GROUP BY run_id, model, police_force, collision_index, collision_severity
QUALIFY risk_rank <= 20
