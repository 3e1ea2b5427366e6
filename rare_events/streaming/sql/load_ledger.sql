SELECT folder, file_name, count(*) FILTER (status = 'loaded') AS n_loaded,
       count(*) FILTER (status = 'rejected') AS n_rejected,
       count(*) FILTER (status = 'loaded' AND collision_index IS NULL) AS n_keyless
FROM (SELECT DISTINCT folder, file_name FROM csv_line)
LEFT JOIN ({{csv_ingest}}) USING (folder, file_name)
WHERE file_name IN ('collision.csv', 'casualty.csv', 'vehicle.csv')
GROUP BY folder, file_name
