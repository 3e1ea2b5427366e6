SELECT {{model_columns}}
FROM ({{collision_variables}})
