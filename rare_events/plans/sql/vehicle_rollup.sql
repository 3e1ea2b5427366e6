SELECT collision_index,
       sum(age_of_vehicle)::DOUBLE / count(age_of_vehicle) AS mean_vehicle_age,
       sum(engine_capacity_cc)::DOUBLE / count(engine_capacity_cc) AS mean_engine_cc,
       count(*) FILTER (vehicle_left_hand_drive = 1) / count(*) AS share_left_hand_drive,
       count(*) FILTER (escooter_flag = 1) / count(*) AS share_escooter
FROM vehicle
WHERE collision_index IS NOT NULL
GROUP BY collision_index
