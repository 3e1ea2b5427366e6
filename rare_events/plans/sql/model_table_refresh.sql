WITH records AS ({{corrected_collisions}})
SELECT {{model_columns}}, update_id
FROM ({{record_variables}})
