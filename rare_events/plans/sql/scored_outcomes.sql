SELECT run_id, model, score_id, collision_index, score, collision_year, police_force,
       collision_severity, coalesce(collision_severity = 1, false)::INTEGER AS actual,
       (score > 0.5)::INTEGER AS predicted
FROM score_log JOIN collision USING (collision_index)
WHERE NOT isnan(score) AND score BETWEEN 0 AND 1
