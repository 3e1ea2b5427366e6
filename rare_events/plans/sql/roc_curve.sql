SELECT DISTINCT run_id, model, score AS threshold,
       (sum(actual) OVER from_top)::BIGINT AS true_positives,
       (sum(1 - actual) OVER from_top)::BIGINT AS false_positives,
       true_positives / nullif(sum(actual) OVER whole, 0) AS true_positive_rate,
       false_positives / nullif(sum(1 - actual) OVER whole, 0) AS false_positive_rate
FROM ({{scored_outcomes}})
WINDOW whole AS (PARTITION BY run_id, model),
       from_top AS (PARTITION BY run_id, model ORDER BY score DESC)
