'longitude', 'latitude', 'number_of_vehicles', 'number_of_casualties', 'n_pedestrians',
'mean_vehicle_age', 'mean_engine_cc'
