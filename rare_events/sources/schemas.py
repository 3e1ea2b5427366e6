"""Declared schemas of the input tables, for streaming reads and casting CSV columns by name."""

from functools import cache

from pyspark.sql.types import StructType

_COLLISION_SCHEMA = """
    collision_index string, collision_year int, collision_ref_no string,
    location_easting_osgr int, location_northing_osgr int, longitude string, latitude string,
    police_force int, collision_severity int, number_of_vehicles int, number_of_casualties int,
    date string, day_of_week int, time string, local_authority_district int,
    local_authority_ons_district string, local_authority_highway string,
    local_authority_highway_current string, first_road_class int, first_road_number int,
    road_type int, speed_limit int, junction_detail_historic int, junction_detail int,
    junction_control int, second_road_class int, pedestrian_crossing_human_control_historic int,
    pedestrian_crossing_physical_facilities_historic int, pedestrian_crossing int,
    light_conditions int, weather_conditions int, road_surface_conditions int,
    special_conditions_at_site int, carriageway_hazards_historic int, carriageway_hazards int,
    urban_or_rural_area int, did_police_officer_attend_scene_of_accident int,
    trunk_road_flag int, lsoa_of_accident_location string, enhanced_severity_collision int,
    collision_injury_based int, collision_adjusted_severity_serious double,
    collision_adjusted_severity_slight double
"""

_CASUALTY_SCHEMA = """
    collision_index string, collision_year int, collision_ref_no string,
    vehicle_reference bigint, casualty_reference bigint, casualty_class int, sex_of_casualty int,
    age_of_casualty int, age_band_of_casualty int, casualty_severity int, casualty_imd_decile int,
    lsoa_of_casualty string, enhanced_casualty_severity int, casualty_injury_based int,
    casualty_adjusted_severity_serious double, casualty_adjusted_severity_slight double,
    casualty_distance_banding int
"""

_VEHICLE_SCHEMA = """
    collision_index string, collision_year int, collision_ref_no string,
    vehicle_reference bigint, vehicle_type int, vehicle_manoeuvre_historic int,
    vehicle_manoeuvre int, vehicle_location_restricted_lane_historic int,
    first_point_of_impact int, vehicle_left_hand_drive int,
    journey_purpose_of_driver_historic int, sex_of_driver int, age_of_driver int,
    age_band_of_driver int, engine_capacity_cc int, propulsion_code int, age_of_vehicle int,
    generic_make_model string, driver_imd_decile int, lsoa_of_driver string, escooter_flag int
"""

_TABLE_SCHEMAS = {
    "collision": _COLLISION_SCHEMA,
    "casualty": _CASUALTY_SCHEMA,
    "vehicle": _VEHICLE_SCHEMA,
    "collision_update": f"update_id bigint, received_at timestamp, {_COLLISION_SCHEMA}",
    "csv_line": "folder string, file_name string, line_no bigint, line_text string",
    "score_log": """
        score_id bigint, run_id bigint, model string, collision_index string, score double,
        scored_at timestamp
    """,
}


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(_TABLE_SCHEMAS[table])


def get_csv_types(table: str) -> dict[str, str]:
    """Map each declared column to its target type when the table is loaded from CSV."""
    coordinates = ("longitude", "latitude")
    return {
        field.name: (
            "double" if field.name in coordinates else field.dataType.simpleString()
        )
        for field in schema_of(table)
    }
