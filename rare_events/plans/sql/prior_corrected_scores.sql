WITH messages AS (
    SELECT DISTINCT score_id, run_id, model, collision_index,
                    if(score BETWEEN 0 AND 1 AND NOT isnan(score), score, NULL) AS score
    FROM score_log
)
SELECT messages.*, train_fatal / train_rows AS prior,
       score * prior / (score * prior + (1 - score) * (1 - prior)) AS corrected_score
FROM messages LEFT JOIN analysis_run USING (run_id)
