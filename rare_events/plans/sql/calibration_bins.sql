SELECT run_id, model,
       len(list_filter(range(1, 10), lambda edge: edge / 10 <= score))::INTEGER AS score_bin,
       count(*) AS n_rows, sum(actual)::BIGINT AS n_fatal, avg(score) AS mean_score,
       avg(actual) AS fatal_rate, avg((score - actual) ** 2) AS mean_squared_error
FROM ({{scored_outcomes}})
GROUP BY 1, 2, 3
