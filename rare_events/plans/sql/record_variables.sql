-- The collision records of `records` with all their model variables.
SELECT *
FROM ({{parsed_records}})
LEFT JOIN ({{casualty_rollup}}) USING (collision_index)
LEFT JOIN ({{vehicle_rollup}}) USING (collision_index)
