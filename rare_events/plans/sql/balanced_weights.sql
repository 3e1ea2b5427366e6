WITH labels AS (
    SELECT collision_index, coalesce(collision_severity = 1, false)::INTEGER AS target_fatal
    FROM collision
)
SELECT *,
       count(*) OVER ()
       / (count(DISTINCT target_fatal) OVER () * count(*) OVER (PARTITION BY target_fatal)) AS weight
FROM labels
