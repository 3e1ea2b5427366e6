SELECT collision_index, change_type, update_id, collision_severity, date, time, speed_limit,
       light_conditions, weather_conditions, number_of_casualties
FROM ({{corrected_collisions}})
