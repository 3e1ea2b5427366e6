WITH records AS ({{corrected_collisions}})
SELECT collision_date, count(*) AS n_collisions, sum(target_fatal)::BIGINT AS n_fatal,
       count(update_id) AS n_from_updates
FROM ({{parsed_records}})
GROUP BY collision_date
