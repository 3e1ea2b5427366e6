-- A row of nulls is added to each table, so that an empty table still lists its columns.
WITH cells AS (
    SELECT 'collision' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM collision UNION ALL BY NAME SELECT NULL AS collision_index)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (collision_index))))
    UNION ALL
    SELECT 'casualty', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM casualty UNION ALL BY NAME SELECT NULL AS collision_index)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (collision_index))))
    UNION ALL
    SELECT 'vehicle', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicle UNION ALL BY NAME SELECT NULL AS collision_index)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (collision_index))))
), labelled AS (
    SELECT table_name || '.' || column_name AS grp,
           if(column_name LIKE '%adjusted%' AND text LIKE '%nan', NULL, text) AS level,
           (collision_severity IS NOT DISTINCT FROM 1)::INTEGER AS actual,
           coalesce(collision_year < 2024, false) AS fitting
    FROM cells JOIN collision USING (collision_index)
), scored AS (
    SELECT grp, actual,
           coalesce(avg(if(fitting, actual, NULL)) OVER (PARTITION BY grp, level),
                    avg(if(fitting, actual, NULL)) OVER (PARTITION BY grp)) AS score
    FROM labelled
    QUALIFY NOT fitting AND score IS NOT NULL
), levels AS (
    SELECT grp, count(DISTINCT [level]) AS n_levels FROM labelled WHERE fitting GROUP BY grp
)
SELECT table_name, column_name, coalesce(n_levels, 0) AS n_levels, roc_auc AS held_out_auc
FROM (SELECT DISTINCT table_name, column_name, table_name || '.' || column_name AS grp FROM cells)
LEFT JOIN levels USING (grp)
LEFT JOIN ({{rank_sum_metrics}}) USING (grp)
