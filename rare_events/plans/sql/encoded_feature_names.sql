WITH entries AS ({{collision_entries}})
SELECT slot, feature, variable, level, n_rows
FROM ({{learned_features}})
