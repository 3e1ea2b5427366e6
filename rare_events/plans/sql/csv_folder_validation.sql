WITH required(file_name, names) AS (
    VALUES
    ('collision.csv', [
        'collision_index', 'collision_year', 'collision_ref_no', 'location_easting_osgr',
        'location_northing_osgr', 'longitude', 'latitude', 'collision_severity',
        'number_of_vehicles', 'number_of_casualties', 'date', 'time', 'local_authority_district',
        'local_authority_ons_district', 'local_authority_highway',
        'local_authority_highway_current', 'junction_detail_historic',
        'pedestrian_crossing_human_control_historic',
        'pedestrian_crossing_physical_facilities_historic', 'carriageway_hazards_historic',
        'did_police_officer_attend_scene_of_accident', 'lsoa_of_accident_location',
        'enhanced_severity_collision', 'collision_injury_based',
        'collision_adjusted_severity_serious', 'collision_adjusted_severity_slight']),
    ('casualty.csv', [
        'collision_index', 'collision_year', 'collision_ref_no', 'casualty_reference',
        'casualty_class', 'age_of_casualty', 'age_band_of_casualty', 'casualty_severity',
        'casualty_imd_decile', 'lsoa_of_casualty', 'enhanced_casualty_severity',
        'casualty_injury_based', 'casualty_adjusted_severity_serious',
        'casualty_adjusted_severity_slight', 'casualty_distance_banding']),
    ('vehicle.csv', [
        'collision_index', 'collision_year', 'collision_ref_no', 'vehicle_manoeuvre_historic',
        'vehicle_location_restricted_lane_historic', 'vehicle_left_hand_drive',
        'journey_purpose_of_driver_historic', 'age_of_driver', 'engine_capacity_cc',
        'age_of_vehicle', 'generic_make_model', 'lsoa_of_driver', 'escooter_flag'])
), expected AS (
    SELECT DISTINCT folder, unnest(['collision.csv', 'casualty.csv', 'vehicle.csv']) AS file_name
    FROM csv_line
), delivered AS (
    SELECT folder, file_name, any_value(fields) FILTER (line_no = 1) AS header,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS lines
    FROM ({{split_lines}})
    GROUP BY folder, file_name
), checked AS (
    SELECT *, list_sort(list_filter(names, lambda name: NOT list_contains(header, name))) AS absent
    FROM expected JOIN required USING (file_name) LEFT JOIN delivered USING (folder, file_name)
)
SELECT folder, file_name,
       CASE WHEN lines IS NULL THEN 'missing_file'
            WHEN header IS NULL THEN 'bad_header'
            WHEN len(absent) > 0 THEN 'missing_columns'
            ELSE 'ok' END AS status,
       if(status = 'missing_columns', array_to_string(absent, ','), NULL) AS absent_columns,
       coalesce(lines, 0) AS data_lines,
       bool_and(status = 'ok') OVER (PARTITION BY folder) AS folder_ok
FROM checked
