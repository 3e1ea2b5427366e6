WITH complete AS (
    SELECT folder
    FROM csv_line
    WHERE file_name IN ('collision.csv', 'casualty.csv', 'vehicle.csv')
    GROUP BY folder
    HAVING count(DISTINCT file_name) = 3
), loaded AS (
    SELECT * FROM ({{csv_ingest}}) JOIN complete USING (folder) WHERE status = 'loaded'
), casualties AS (
    SELECT folder, collision_index, count(*) FILTER (casualty_class = 3) AS n_pedestrians,
           avg(age_band_of_casualty) AS mean_casualty_age_band,
           avg(casualty_imd_decile) AS mean_casualty_imd,
           max(casualty_distance_banding) AS max_casualty_distance_band
    FROM loaded
    WHERE file_name = 'casualty.csv'
    GROUP BY folder, collision_index
), vehicles AS (
    SELECT folder, collision_index, avg(age_of_vehicle) AS mean_vehicle_age,
           avg(engine_capacity_cc) AS mean_engine_cc,
           count(*) FILTER (vehicle_left_hand_drive = 1) / count(*) AS share_left_hand_drive,
           count(*) FILTER (escooter_flag = 1) / count(*) AS share_escooter
    FROM loaded
    WHERE file_name = 'vehicle.csv'
    GROUP BY folder, collision_index
)
SELECT *
FROM (
    SELECT folder, line_no, collision_index,
           coalesce(collision_severity = 1, false)::INTEGER AS target_fatal
    FROM loaded
    WHERE file_name = 'collision.csv'
)
LEFT JOIN casualties USING (folder, collision_index)
LEFT JOIN vehicles USING (folder, collision_index)
