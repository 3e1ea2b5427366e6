WITH named AS (
    SELECT folder, file_name, generate_subscripts(fields, 1)::INTEGER AS column_no,
           unnest(fields) AS column_name
    FROM ({{split_lines}})
    WHERE line_no = 1
), cells AS (
    SELECT named.*, line_no, fields[column_no] AS text
    FROM named LEFT JOIN (SELECT * FROM ({{delivered_records}}) WHERE loaded) USING (folder, file_name)
)
SELECT folder, file_name, column_no, column_name, count(text) AS n_values,
       count(line_no) - count(text) AS n_missing,
       CASE WHEN column_name = 'collision_index' THEN 'string'
            WHEN n_values = 0 THEN 'empty'
            WHEN n_values = count(try_cast(text AS BIGINT))
                FILTER (regexp_full_match(text, ' *[+-]?[0-9]+ *')) THEN 'integer'
            WHEN n_values = count(*) FILTER (
                regexp_full_match(text, {{number_pattern}}) AND isfinite(try_cast(text AS DOUBLE))
            ) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY folder, file_name, column_no, column_name
