WITH messages AS (
    SELECT run_id, model,
           date_trunc('week', make_timestamp(epoch_us(scored_at)))::DATE AS week_start,
           CASE WHEN score IS NULL OR isnan(score) OR score NOT BETWEEN 0 AND 1 THEN 'invalid'
                WHEN collision.collision_index IS NULL THEN 'unmatched'
                WHEN score > 0.5 THEN if(collision_severity = 1, 'hit', 'false alarm')
                ELSE if(collision_severity = 1, 'miss', 'quiet') END AS outcome
    FROM (SELECT DISTINCT * FROM score_log) LEFT JOIN collision USING (collision_index)
)
SELECT run_id, model, week_start, count(*) AS n_messages,
       count(*) FILTER (outcome = 'invalid') AS n_invalid,
       count(*) FILTER (outcome = 'unmatched') AS n_unmatched,
       count(*) FILTER (outcome = 'hit') AS true_positives,
       count(*) FILTER (outcome = 'false alarm') AS false_positives,
       count(*) FILTER (outcome = 'miss') AS false_negatives,
       count(*) FILTER (outcome = 'quiet') AS true_negatives
FROM messages
GROUP BY run_id, model, week_start
