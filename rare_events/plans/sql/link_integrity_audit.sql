WITH keys AS (
    SELECT collision_index AS key FROM collision
    UNION SELECT collision_index FROM vehicle
    UNION SELECT collision_index FROM casualty
), counted AS (
    SELECT key, collision_index, number_of_vehicles, number_of_casualties,
           (SELECT count(*) FROM vehicle v WHERE v.collision_index IS NOT DISTINCT FROM key)
               AS vehicle_rows,
           (SELECT count(*) FROM casualty c WHERE c.collision_index IS NOT DISTINCT FROM key)
               AS casualty_rows
    FROM keys LEFT JOIN collision ON collision_index = key
)
SELECT key AS collision_index,
       CASE WHEN counted.collision_index IS NULL THEN 'orphan'
            WHEN vehicle_rows = 0 OR casualty_rows = 0 THEN 'childless'
            WHEN vehicle_rows <> number_of_vehicles OR casualty_rows <> number_of_casualties
                THEN 'count_mismatch' END AS finding,
       vehicle_rows, casualty_rows, number_of_vehicles, number_of_casualties
FROM counted
WHERE finding IS NOT NULL
