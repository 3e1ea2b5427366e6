WITH entries AS ({{collision_entries}})
SELECT collision_index, slot,
       if(entries.level IS NULL, coalesce((value - center) / divisor, 0), 1) AS value
FROM entries JOIN ({{learned_features}}) USING (feature)
