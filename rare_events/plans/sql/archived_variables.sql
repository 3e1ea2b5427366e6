-- Every archived feature with the variable that it encodes.
SELECT run_id, feature, coefficient, importance,
       CASE WHEN list_contains(numeric_features, feature) THEN feature
            ELSE coalesce(
                (SELECT arg_max(name, length(name))
                 FROM unnest(categorical_features) AS listed(name)
                 WHERE starts_with(feature, name || '_')),
                feature) END AS variable
FROM run_feature LEFT JOIN analysis_run USING (run_id)
