WITH scored AS ({{scored_outcomes}}),
classes AS (
    SELECT run_id, model, class::VARCHAR AS report_line,
           coalesce(avg((actual = class)::INTEGER) FILTER (predicted = class), 0) AS precision,
           coalesce(avg((predicted = class)::INTEGER) FILTER (actual = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score,
           count(*) FILTER (actual = class) AS support
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class FROM scored)
    GROUP BY run_id, model, class
)
SELECT * FROM classes
UNION ALL
SELECT run_id, model, 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT
FROM classes
GROUP BY run_id, model
UNION ALL
SELECT run_id, model, 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1_score * support) / sum(support),
       sum(support)::BIGINT
FROM classes
GROUP BY run_id, model
UNION ALL
SELECT run_id, model, 'accuracy', NULL, NULL, avg((actual = predicted)::INTEGER), count(*)
FROM scored
GROUP BY run_id, model
