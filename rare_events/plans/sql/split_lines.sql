-- Every delivered line with its unquoted fields, null unless it is a valid record.
SELECT *,
       CASE WHEN line_text <> ''
                 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN list_transform(
                regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),'),
                lambda field: if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
            ) END AS fields
FROM csv_line
