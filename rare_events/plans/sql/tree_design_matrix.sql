WITH entries AS ({{collision_entries}})
SELECT collision_index, feature, if(entries.level IS NULL, coalesce(value, center), 1) AS value
FROM entries JOIN ({{learned_features}}) USING (feature)
