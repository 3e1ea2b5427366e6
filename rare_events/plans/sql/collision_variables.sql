WITH records AS (SELECT *, coalesce(collision_year >= 2024, true) AS held_out FROM collision)
{{record_variables}}
