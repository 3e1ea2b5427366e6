WITH texts AS (
    SELECT folder, file_name, line_no, loaded,
           list_transform(
               ['collision_index', 'collision_severity', 'date', 'time', 'number_of_vehicles',
                'number_of_casualties', 'longitude', 'latitude', 'casualty_class',
                'age_band_of_casualty', 'casualty_imd_decile', 'casualty_distance_banding',
                'age_of_vehicle', 'engine_capacity_cc', 'vehicle_left_hand_drive', 'escooter_flag'],
               lambda name: if(loaded, fields[list_position(header, name)], NULL)) AS text
    FROM ({{delivered_records}})
    WHERE file_name IN ('collision.csv', 'casualty.csv', 'vehicle.csv')
), numbers AS (
    SELECT *, list_transform(text, lambda own: if(
        regexp_full_match(own, {{number_pattern}}) AND isfinite(try_cast(own AS DOUBLE)),
        try_cast(own AS DOUBLE), NULL)) AS number
    FROM texts
), wholes AS (
    SELECT *, list_transform(number, lambda own: if(
        own = floor(own), try_cast(own AS INTEGER), NULL)) AS whole
    FROM numbers
)
SELECT folder, file_name, line_no, if(loaded, 'loaded', 'rejected') AS status,
       text[1] AS collision_index, whole[2] AS collision_severity, text[3] AS date, text[4] AS time,
       whole[5] AS number_of_vehicles, whole[6] AS number_of_casualties, number[7] AS longitude,
       number[8] AS latitude, whole[9] AS casualty_class, whole[10] AS age_band_of_casualty,
       whole[11] AS casualty_imd_decile, whole[12] AS casualty_distance_banding,
       whole[13] AS age_of_vehicle, whole[14] AS engine_capacity_cc,
       whole[15] AS vehicle_left_hand_drive, whole[16] AS escooter_flag
FROM wholes
