-- One row per row of `variables` and model variable, with its numeric value or its level.
SELECT id, variable, value, level, concat_ws('_', variable, level) AS feature
FROM (
    SELECT id, variable, value, NULL::VARCHAR AS level
    FROM (SELECT id, COLUMNS([{{numeric_variables}}])::DOUBLE FROM variables)
    UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL
    SELECT id, variable, NULL,
           CASE WHEN text IS NULL THEN 'missing'
                WHEN text LIKE '%e-%' THEN
                    regexp_extract(text, '^-?') || '0.'
                    || repeat('0', split_part(text, 'e-', 2)::INTEGER - 1)
                    || regexp_replace(text, 'e.*|[-.]', '', 'g')
                ELSE text END
    FROM (SELECT id, COLUMNS([{{categorical_variables}}])::VARCHAR FROM variables)
    UNPIVOT INCLUDE NULLS (text FOR variable IN (COLUMNS(* EXCLUDE (id))))
)
