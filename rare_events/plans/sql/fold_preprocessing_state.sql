WITH entries AS ({{collision_entries}}),
folds AS (
    SELECT DISTINCT collision_year AS held_out_year, variable
    FROM entries
    WHERE collision_year IS NOT NULL
), fitting AS (
    SELECT held_out_year, folds.variable, feature, value, level,
           avg(value) OVER (PARTITION BY held_out_year, folds.variable) AS mean
    FROM folds
    LEFT JOIN entries
        ON entries.variable = folds.variable AND collision_year IS DISTINCT FROM held_out_year
)
SELECT held_out_year, variable, count(feature) AS fit_rows, any_value(mean) AS center,
       stddev_pop(coalesce(value, mean)) AS spread,
       if(variable IN ({{numeric_variables}}), NULL, count(DISTINCT level))::INTEGER AS n_levels
FROM fitting
GROUP BY held_out_year, variable
