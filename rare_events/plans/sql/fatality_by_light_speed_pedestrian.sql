WITH texts AS (
    SELECT coalesce(light_conditions::VARCHAR, 'missing') AS own_light,
           coalesce(speed_limit::VARCHAR, 'missing') AS own_speed,
           CASE WHEN n_pedestrians IS NULL THEN 'missing'
                WHEN n_pedestrians = 0 THEN 'no' ELSE 'yes' END AS own_pedestrian,
           target_fatal
    FROM ({{collision_variables}})
)
SELECT coalesce(own_light, 'all') AS light, coalesce(own_speed, 'all') AS speed,
       coalesce(own_pedestrian, 'all') AS pedestrian, count(*) AS n_collisions,
       sum(target_fatal)::BIGINT AS n_fatal, avg(target_fatal) AS fatal_rate
FROM texts
GROUP BY CUBE (own_light, own_speed, own_pedestrian)
HAVING count(*) > 0
