WITH counts AS (
    SELECT variable, level, value, count(*) FILTER (NOT held_out) AS fit,
           count(*) FILTER (held_out) AS held, coalesce(level = 'missing', value IS NULL) AS missing
    FROM ({{collision_entries}})
    GROUP BY variable, level, value
), gaps AS (
    SELECT variable, level, value,
           fit / nullif(sum(fit) OVER own, 0) - held / nullif(sum(held) OVER own, 0) AS gap
    FROM counts
    WHERE level IS NOT NULL OR value IS NOT NULL
    WINDOW own AS (PARTITION BY variable)
), distances AS (
    SELECT variable, if(count(level) > 0, sum(abs(gap)) / 2, max(abs(below))) AS distance
    FROM (SELECT *, sum(gap) OVER (PARTITION BY variable ORDER BY value) AS below FROM gaps)
    GROUP BY variable
), listed AS (
    SELECT unnest([{{numeric_variables}}]) AS variable, 'numeric' AS feature_role
    UNION ALL
    SELECT unnest([{{categorical_variables}}]), 'categorical'
)
SELECT variable, feature_role,
       coalesce(sum(fit), 0)::BIGINT AS fit_rows, coalesce(sum(held), 0)::BIGINT AS held_out_rows,
       sum(fit * missing::INTEGER) / nullif(fit_rows, 0) AS fit_missing_share,
       sum(held * missing::INTEGER) / nullif(held_out_rows, 0) AS held_out_missing_share,
       any_value(distance) AS distance
FROM listed LEFT JOIN counts USING (variable) LEFT JOIN distances USING (variable)
GROUP BY variable, feature_role
