WITH variables AS (SELECT collision_index AS id, * FROM ({{collision_variables}}))
SELECT id AS collision_index,
       row_number() OVER (PARTITION BY id ORDER BY contribution DESC, slot)::INTEGER AS reason_rank,
       feature, contribution
FROM ({{newest_lasso_terms}})
WHERE log_odds > 0 AND contribution > 0
QUALIFY reason_rank <= 3
