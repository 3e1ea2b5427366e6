-- Every data line with its file's header, and with null for missing markers.
WITH lines AS ({{split_lines}})
SELECT folder, file_name, line_no, header, coalesce(len(fields) <= len(header), false) AS loaded,
       list_transform(fields, lambda field: if(field IN (
           '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
           '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
       ), NULL, field)) AS fields
FROM lines
LEFT JOIN (SELECT folder, file_name, fields AS header FROM lines WHERE line_no = 1)
    USING (folder, file_name)
WHERE line_no > 1 AND line_text <> ''
