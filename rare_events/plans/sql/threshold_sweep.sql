WITH counts AS (
    SELECT run_id, model, cut::INTEGER AS threshold_percent,
           count(*) FILTER (actual = 1 AND score > cut / 100) AS tp,
           count(*) FILTER (actual = 0 AND score > cut / 100) AS fp,
           count(*) FILTER (actual = 1 AND score <= cut / 100) AS fn,
           count(*) FILTER (actual = 0 AND score <= cut / 100) AS tn
    FROM (SELECT *, unnest(range(5, 100, 5)) AS cut FROM ({{scored_outcomes}}))
    GROUP BY run_id, model, cut
)
SELECT run_id, model, threshold_percent, tp AS true_positives, fp AS false_positives,
       fn AS false_negatives, tn AS true_negatives, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       tp / greatest(tp + fn, 1) AS recall_fatal, tp / greatest(tp + fp, 1) AS precision_fatal,
       fp / greatest(fp + tn, 1) AS false_positive_rate
FROM counts
