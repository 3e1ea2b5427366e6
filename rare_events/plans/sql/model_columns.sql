collision_index, target_fatal, longitude, latitude, number_of_vehicles, number_of_casualties,
police_force, first_road_class, first_road_number, road_type, speed_limit, junction_detail,
junction_control, second_road_class, pedestrian_crossing, light_conditions, weather_conditions,
road_surface_conditions, special_conditions_at_site, carriageway_hazards, urban_or_rural_area,
trunk_road_flag, n_pedestrians, mean_casualty_age_band, mean_casualty_imd,
max_casualty_distance_band, mean_vehicle_age, mean_engine_cc, share_left_hand_drive,
share_escooter, hour_of_day, time_band, day_of_week, month, is_weekend
