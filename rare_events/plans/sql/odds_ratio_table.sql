SELECT run_id, slot, feature, coefficient, exp(coefficient) AS odds_ratio,
       abs(coefficient) AS abs_log_odds,
       row_number() OVER (PARTITION BY run_id ORDER BY abs(coefficient) DESC, feature, slot)::INTEGER
           AS strength_rank
FROM run_feature
WHERE coefficient <> 0
