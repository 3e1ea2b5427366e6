WITH typed AS (
    SELECT *
    FROM ({{csv_type_inference}})
    WHERE file_name IN ('collision.csv', 'casualty.csv', 'vehicle.csv')
      AND column_name NOT IN ('collision_index', 'collision_ref_no')
    QUALIFY column_no = min(column_no) OVER (PARTITION BY folder, file_name, column_name)
), cells AS (
    SELECT folder, file_name, column_name, inferred_type, fields[column_no] AS text,
           try_cast(text AS DOUBLE) AS number, abs(number)::VARCHAR AS shortest,
           try_cast(split_part(shortest, 'e', 2) AS INTEGER) AS exponent,
           replace(split_part(shortest, 'e', 1), '.', '') AS digits
    FROM typed JOIN (SELECT * FROM ({{delivered_records}}) WHERE loaded) USING (folder, file_name)
)
SELECT file_name, column_name,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN inferred_type = 'string' THEN text
            WHEN inferred_type = 'integer' THEN try_cast(text AS BIGINT)::VARCHAR
            ELSE if(number < 0, '-', '')
                 || CASE WHEN exponent < 0 THEN '0.' || repeat('0', -exponent - 1) || digits
                         WHEN exponent > 0 THEN rpad(digits, exponent + 1, '0')
                         ELSE regexp_replace(shortest, '\.0$', '') END
       END AS level,
       count(*) AS n_rows, count(DISTINCT folder) AS n_folders
FROM cells
GROUP BY ALL
