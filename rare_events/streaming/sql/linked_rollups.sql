SELECT collision_index, target_fatal, n_pedestrians, mean_casualty_age_band, mean_casualty_imd,
       max_casualty_distance_band, mean_vehicle_age, mean_engine_cc, share_left_hand_drive,
       share_escooter
FROM ({{collision_variables}})
