SELECT collision_index,
       count(*) FILTER (casualty_class = 3) AS n_pedestrians,
       sum(age_band_of_casualty)::DOUBLE / count(age_band_of_casualty) AS mean_casualty_age_band,
       sum(casualty_imd_decile)::DOUBLE / count(casualty_imd_decile) AS mean_casualty_imd,
       max(casualty_distance_banding) AS max_casualty_distance_band
FROM casualty
WHERE collision_index IS NOT NULL
GROUP BY collision_index
