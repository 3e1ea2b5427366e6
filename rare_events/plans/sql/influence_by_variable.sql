SELECT run_id, variable AS parent_category, max(abs(coefficient)) AS max_influence,
       first(feature ORDER BY abs(coefficient) DESC, feature) AS driver_feature,
       row_number() OVER (PARTITION BY run_id ORDER BY max_influence DESC, variable)::INTEGER
           AS influence_rank
FROM ({{archived_variables}})
WHERE coefficient <> 0
GROUP BY run_id, variable
