SELECT run_id, model, count(*) AS n_rows, sum(actual)::BIGINT AS n_fatal, avg(actual) AS base_rate,
       avg(share) FILTER (actual = 1) AS average_precision
FROM (
    SELECT *, avg(actual) OVER (PARTITION BY run_id, model ORDER BY score DESC) AS share
    FROM ({{scored_outcomes}})
)
GROUP BY run_id, model
