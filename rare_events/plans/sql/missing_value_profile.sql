-- A row of nulls is added to each table, so that an empty table still lists its columns.
WITH cells AS (
    SELECT 'collision' AS table_name, *
    FROM (
        SELECT true AS counted, COLUMNS(*)::VARCHAR FROM collision
        UNION ALL BY NAME SELECT false AS counted
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
    UNION ALL
    SELECT 'casualty', *
    FROM (
        SELECT true AS counted, COLUMNS(*)::VARCHAR FROM casualty
        UNION ALL BY NAME SELECT false AS counted
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
    UNION ALL
    SELECT 'vehicle', *
    FROM (
        SELECT true AS counted, COLUMNS(*)::VARCHAR FROM vehicle
        UNION ALL BY NAME SELECT false AS counted
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
), records AS (
    SELECT * FROM collision
), parsed AS (
    UNPIVOT (
        SELECT count(longitude) AS longitude, count(latitude) AS latitude,
               count(collision_date) AS date, count(hour_of_day) AS time
        FROM ({{parsed_records}})
    ) ON COLUMNS(*) INTO NAME column_name VALUE n_valid
)
SELECT table_name, column_name,
       count(*) FILTER (counted) AS n_rows,
       count(*) FILTER (
           counted AND (text IS NULL OR column_name LIKE '%adjusted%' AND text LIKE '%nan')
       ) AS n_null,
       count(*) FILTER (text = if(column_name LIKE '%adjusted%', '-1.0', '-1')) AS n_unknown,
       coalesce(count(text) - any_value(n_valid), 0) AS n_invalid
FROM cells LEFT JOIN parsed USING (column_name)
GROUP BY table_name, column_name
