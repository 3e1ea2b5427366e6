SELECT coalesce(age_band_of_driver, -1) AS age_band_of_driver,
       coalesce(sex_of_driver, -1) AS sex_of_driver,
       coalesce(driver_imd_decile, -1) AS driver_imd_decile,
       count(*) AS n_vehicles,
       count(DISTINCT collision_index) AS n_collisions,
       count(DISTINCT collision_index) FILTER (collision_severity = 1) AS n_fatal,
       n_fatal / n_collisions AS fatal_rate
FROM vehicle JOIN collision USING (collision_index)
GROUP BY 1, 2, 3
