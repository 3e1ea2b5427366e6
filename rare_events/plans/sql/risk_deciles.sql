WITH numbered AS (
    SELECT *,
           10 * (row_number() OVER (PARTITION BY run_id, model ORDER BY score DESC, score_id) - 1)
               // count(*) OVER whole + 1 AS decile,
           nullif(sum(actual) OVER whole, 0) AS all_fatal,
           count(*) OVER whole AS all_rows
    FROM ({{scored_outcomes}})
    WINDOW whole AS (PARTITION BY run_id, model)
)
SELECT run_id, model, decile::INTEGER AS decile, count(*) AS n_rows, sum(actual)::BIGINT AS n_fatal,
       min(score) AS min_score,
       sum(sum(actual)) OVER (PARTITION BY run_id, model ORDER BY decile) / all_fatal
           AS captured_share,
       avg(actual) * all_rows / all_fatal AS lift
FROM numbered
GROUP BY run_id, model, decile, all_fatal, all_rows
