WITH winners AS (
    SELECT *
    FROM collision_update
    WHERE collision_index IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY collision_index ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT *,
       if(collision_index IN (SELECT collision_index FROM collision), 'updated', 'inserted')
           AS change_type
FROM winners
UNION ALL BY NAME
SELECT *, 'kept' AS change_type FROM collision ANTI JOIN winners USING (collision_index)
