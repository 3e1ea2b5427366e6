WITH entries AS ({{collision_entries}}),
scores AS (
    SELECT collision_index, held_out, feature, (coalesce(value, center) - center) / divisor AS score
    FROM entries LEFT JOIN ({{learned_features}}) USING (feature)
)
SELECT collision_index, held_out,
       max(score) FILTER (feature = 'longitude') AS longitude,
       max(score) FILTER (feature = 'latitude') AS latitude,
       max(score) FILTER (feature = 'number_of_vehicles') AS number_of_vehicles,
       max(score) FILTER (feature = 'number_of_casualties') AS number_of_casualties,
       max(score) FILTER (feature = 'n_pedestrians') AS n_pedestrians,
       max(score) FILTER (feature = 'mean_vehicle_age') AS mean_vehicle_age,
       max(score) FILTER (feature = 'mean_engine_cc') AS mean_engine_cc
FROM scores
GROUP BY collision_index, held_out
