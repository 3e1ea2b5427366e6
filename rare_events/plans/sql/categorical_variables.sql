'carriageway_hazards', 'day_of_week', 'first_road_class', 'first_road_number', 'hour_of_day',
'is_weekend', 'junction_control', 'junction_detail', 'light_conditions',
'max_casualty_distance_band', 'mean_casualty_age_band', 'mean_casualty_imd', 'month',
'pedestrian_crossing', 'police_force', 'road_surface_conditions', 'road_type',
'second_road_class', 'share_escooter', 'share_left_hand_drive', 'special_conditions_at_site',
'speed_limit', 'time_band', 'trunk_road_flag', 'urban_or_rural_area', 'weather_conditions'
