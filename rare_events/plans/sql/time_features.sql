WITH records AS (SELECT * FROM collision)
SELECT collision_index, collision_date, hour_of_day, time_band, day_of_week, month, is_weekend
FROM ({{parsed_records}})
