WITH names AS (SELECT [{{numeric_variables}}, {{categorical_variables}}] AS names),
listed AS (SELECT unnest(names) AS variable, generate_subscripts(names, 1) AS position FROM names)
SELECT variable, position::INTEGER AS variable_no,
       if(position <= 7, 'numeric', 'categorical') AS feature_role,
       count(feature) AS n_rows,
       count(feature) FILTER (value IS NULL AND coalesce(level, 'missing') = 'missing') AS n_missing,
       (count(DISTINCT level) + least(count(value), 1))::INTEGER AS n_features
FROM listed LEFT JOIN ({{collision_entries}}) USING (variable)
GROUP BY variable, position
