WITH levels AS (
    SELECT variable, level, count(*) FILTER (target_fatal = 1) AS a,
           count(*) FILTER (target_fatal = 0) AS b
    FROM ({{collision_entries}})
    WHERE level IS NOT NULL
    GROUP BY variable, level
), cells AS (
    SELECT *, sum(a) OVER (PARTITION BY variable) - a AS c,
           sum(b) OVER (PARTITION BY variable) - b AS d
    FROM levels
)
SELECT variable, level, a + b AS n_collisions, a AS n_fatal, a / (a + b) AS fatal_rate,
       a * d / nullif(b * c, 0) AS odds_ratio
FROM cells
