-- The terms of the newest archived lasso for each row of `variables`, with the row's log-odds.
WITH newest AS (SELECT * FROM analysis_run ORDER BY finished_at DESC, run_id DESC LIMIT 1),
terms AS (
    SELECT id, slot, feature,
           coalesce(coefficient * if(level IS NULL, (value - center) / nullif(spread, 0), 1), 0)
               AS contribution
    FROM ({{variable_entries}})
    LEFT JOIN (SELECT * FROM run_feature SEMI JOIN newest USING (run_id)) USING (feature)
)
SELECT *, (SELECT run_id FROM newest) AS run_id,
       (SELECT intercept FROM newest) + sum(contribution) OVER (PARTITION BY id) AS log_odds
FROM terms
WHERE EXISTS (SELECT 1 FROM newest)
