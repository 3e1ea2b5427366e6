WITH variables AS (SELECT collision_index AS id, * FROM ({{collision_variables}}))
SELECT collision_index, collision_year, held_out, target_fatal, variable, value, level, feature
FROM ({{variable_entries}}) JOIN variables USING (id)
