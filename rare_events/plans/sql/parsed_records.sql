-- The collision records of `records` with their label and their text columns parsed.
SELECT * EXCLUDE (longitude, latitude, day_of_week),
       coalesce(collision_severity = 1, false)::INTEGER AS target_fatal,
       CASE WHEN regexp_full_match(longitude, {{number_pattern}})
                 AND isfinite(try_cast(longitude AS DOUBLE))
            THEN try_cast(longitude AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(latitude, {{number_pattern}})
                 AND isfinite(try_cast(latitude AS DOUBLE))
            THEN try_cast(latitude AS DOUBLE) END AS latitude,
       CASE WHEN hour_of_day < 6 THEN 'night'
            WHEN hour_of_day < 10 THEN 'morning_peak'
            WHEN hour_of_day < 16 THEN 'daytime'
            WHEN hour_of_day < 20 THEN 'evening_peak'
            WHEN hour_of_day < 24 THEN 'late_evening'
            ELSE 'unknown' END AS time_band,
       (isodow(collision_date) - 1)::INTEGER AS day_of_week,
       month(collision_date)::INTEGER AS month,
       coalesce(isodow(collision_date) > 5, false)::INTEGER AS is_weekend
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{1,2}')
                     AND try_cast(split_part(time, ':', 1) AS INTEGER) < 24
                     AND try_cast(split_part(time, ':', 2) AS INTEGER) < 60
                THEN try_cast(split_part(time, ':', 1) AS INTEGER) END AS hour_of_day,
           CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     AND date NOT LIKE '%/0000'
                THEN try_strptime(date, '%d/%m/%Y')::DATE END AS collision_date
    FROM records
)
