WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (collision_severity = 1) AS fatal, (n + 4) // 5 AS test,
           test * fatal // n + (test * fatal % n > test * (n - fatal) % n)::INTEGER AS test_fatal
    FROM collision
    HAVING count(*) > 0
), sides AS (
    SELECT 'test' AS split, test AS n_rows, test_fatal AS n_fatal FROM sizes
    UNION ALL
    SELECT 'train', n - test, fatal - test_fatal FROM sizes
)
SELECT *, 33 AS n_variables, 7 AS n_numeric, 26 AS n_categorical
FROM sides
WHERE n_rows > 0
