-- The encoded features that the rows of `entries` which are not held out give.
SELECT (row_number() OVER (
            ORDER BY list_position([{{numeric_variables}}], variable) NULLS LAST, variable, level
        ) - 1)::INTEGER AS slot,
       *
FROM (
    SELECT feature, variable, level, count(value) + count(level) AS n_rows,
           any_value(center) AS center,
           CASE WHEN min(value) = max(value) THEN 1
                ELSE stddev_pop(coalesce(value, center)) END AS divisor
    FROM (SELECT *, avg(value) OVER (PARTITION BY variable) AS center FROM entries WHERE NOT held_out)
    GROUP BY feature, variable, level
)
WHERE n_rows > 0
