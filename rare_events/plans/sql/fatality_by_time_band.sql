SELECT time_band, is_weekend, count(*) AS n_collisions, sum(target_fatal)::BIGINT AS n_fatal,
       avg(target_fatal) AS fatal_rate, avg(mean_vehicle_age) AS mean_vehicle_age,
       sum(coalesce(n_pedestrians, 0))::BIGINT AS n_pedestrians
FROM ({{collision_variables}})
GROUP BY time_band, is_weekend
