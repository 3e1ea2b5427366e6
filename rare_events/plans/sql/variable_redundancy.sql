WITH filled AS (
    SELECT collision_index, variable, level,
           if(min(value) OVER own < max(value) OVER own, coalesce(value, avg(value) OVER own), NULL)
               AS value
    FROM ({{collision_entries}})
    WINDOW own AS (PARTITION BY variable)
), paired AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, a.level AS level_a,
           b.level AS level_b, a.value AS value_a, b.value AS value_b
    FROM filled AS a JOIN filled AS b USING (collision_index)
    WHERE a.variable < b.variable
), cells AS (
    SELECT variable_a, variable_b, level_a, level_b,
           count(*) * count(*)
               / sum(count(*)) OVER (PARTITION BY variable_a, variable_b, level_a)
               / sum(count(*)) OVER (PARTITION BY variable_a, variable_b, level_b) AS term
    FROM paired
    WHERE level_a IS NOT NULL AND level_b IS NOT NULL
    GROUP BY variable_a, variable_b, level_a, level_b
), measured AS (
    SELECT variable_a, variable_b,
           sqrt(greatest(sum(term) - 1, 0)
                / nullif(least(count(DISTINCT level_a), count(DISTINCT level_b)) - 1, 0))
               AS association
    FROM cells
    GROUP BY variable_a, variable_b
    UNION ALL
    SELECT variable_a, variable_b, corr(value_a, value_b)
    FROM paired
    WHERE value_a IS NOT NULL AND value_b IS NOT NULL
    GROUP BY variable_a, variable_b
), listed AS (
    SELECT unnest([{{numeric_variables}}]) AS variable, 'numeric' AS feature_role
    UNION ALL
    SELECT unnest([{{categorical_variables}}]), 'categorical'
)
SELECT a.variable AS variable_a, b.variable AS variable_b, feature_role, association
FROM listed AS a
JOIN listed AS b USING (feature_role)
LEFT JOIN measured ON (a.variable, b.variable) = (measured.variable_a, measured.variable_b)
WHERE a.variable < b.variable
