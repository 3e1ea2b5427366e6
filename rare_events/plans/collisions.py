"""Road collision domain configuration: columns, codes, roll-ups and hyperparameter grids."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from rare_events.functions.numeric import binary_label
from rare_events.models.lasso import LassoParams
from rare_events.models.trees import ForestParams
from rare_events.operators.rollup import count_where, max_of, mean_of, share_where

KEY = "collision_index"
TARGET = "target_fatal"
YEAR = "collision_year"

# Coded values used in the source tables.
FATAL_SEVERITY = 1
PEDESTRIAN_CLASS = 3
UNKNOWN_CODE = -1

# Columns that must be excluded from models: identifiers, location codes, legacy encodings and
# post-outcome fields that would leak the target. Each list follows its table's column order.
DROPPED_COLUMNS = {
    "collision": (
        "collision_year",
        "collision_ref_no",
        "location_easting_osgr",
        "location_northing_osgr",
        "collision_severity",
        "local_authority_district",
        "local_authority_ons_district",
        "local_authority_highway",
        "local_authority_highway_current",
        "junction_detail_historic",
        "pedestrian_crossing_human_control_historic",
        "pedestrian_crossing_physical_facilities_historic",
        "carriageway_hazards_historic",
        "did_police_officer_attend_scene_of_accident",
        "lsoa_of_accident_location",
        "enhanced_severity_collision",
        "collision_injury_based",
        "collision_adjusted_severity_serious",
        "collision_adjusted_severity_slight",
    ),
    "casualty": (
        "collision_year",
        "collision_ref_no",
        "casualty_reference",
        "age_of_casualty",
        "casualty_severity",
        "lsoa_of_casualty",
        "enhanced_casualty_severity",
        "casualty_injury_based",
        "casualty_adjusted_severity_serious",
        "casualty_adjusted_severity_slight",
    ),
    "vehicle": (
        "collision_year",
        "collision_ref_no",
        "vehicle_manoeuvre_historic",
        "vehicle_location_restricted_lane_historic",
        "journey_purpose_of_driver_historic",
        "age_of_driver",
        "generic_make_model",
        "lsoa_of_driver",
    ),
}

CASUALTY_ROLLUPS = (
    count_where("n_pedestrians", "casualty_class", PEDESTRIAN_CLASS),
    mean_of("mean_casualty_age_band", "age_band_of_casualty"),
    mean_of("mean_casualty_imd", "casualty_imd_decile"),
    max_of("max_casualty_distance_band", "casualty_distance_banding"),
)
VEHICLE_ROLLUPS = (
    mean_of("mean_vehicle_age", "age_of_vehicle"),
    mean_of("mean_engine_cc", "engine_capacity_cc"),
    share_where("share_left_hand_drive", "vehicle_left_hand_drive", 1),
    share_where("share_escooter", "escooter_flag", 1),
)
ROLLUP_NAMES = tuple(measure.name for measure in CASUALTY_ROLLUPS + VEHICLE_ROLLUPS)

# Numeric variables. All other variables are treated as categorical.
RAW_NUMERIC_COLUMNS = (
    "longitude",
    "latitude",
    "number_of_vehicles",
    "number_of_casualties",
)
NUMERIC_COLUMNS = (
    *RAW_NUMERIC_COLUMNS,
    "n_pedestrians",
    "mean_vehicle_age",
    "mean_engine_cc",
)
NON_FEATURE_COLUMNS = (KEY, TARGET, YEAR, "vehicle_reference")

# Source columns that are referenced by name.
USED_COLUMNS = {
    "collision": (KEY, "collision_severity", "date", "time", *RAW_NUMERIC_COLUMNS),
    "casualty": (KEY, *(measure.column for measure in CASUALTY_ROLLUPS)),
    "vehicle": (KEY, *(measure.column for measure in VEHICLE_ROLLUPS)),
}
REQUIRED = {
    table: USED_COLUMNS[table] + DROPPED_COLUMNS[table] for table in USED_COLUMNS
}

# Updates are ordered by `received_at`; on a tie, the higher `update_id` is newer.
UPDATE_VERSION_COLUMNS = ("received_at", "update_id")

# Experiment settings.
SEED = 69
BASELINE_SEED = 69
FOREST_SEED = 68
TEST_FRACTION = 0.2
NUM_FOLDS = 5
FIRST_HELD_OUT_YEAR = 2024
TOP_N_VARIABLES = 20

LASSO_NAME = "Lasso Logistic Regression"
FOREST_NAME = "Random Forest"

# Hyperparameter grids; ties go to the earlier candidate.
LASSO_GRID = tuple(LassoParams(c) for c in (0.001, 0.01, 0.1, 1.0))
FOREST_GRID = tuple(
    ForestParams(max_depth, min_leaf, trees=200, seed=FOREST_SEED)
    for max_depth in (10, 20, 30)
    for min_leaf in (1, 5, 10)
)

# Fixed hyperparameters for jobs that fit without a grid search.
STANDARD_LASSO = LassoParams(0.01)
REGIONAL_LASSO = LassoParams(0.1)
STANDARD_FOREST = ForestParams(max_depth=10, min_leaf=10, trees=200, seed=FOREST_SEED)

# Maps the operators' generic column names to those used in collision reports.
FATAL_COLUMN_ALIASES = {
    "n_positive": "n_fatal",
    "positive_rate": "fatal_rate",
    "recall": "recall_fatal",
    "precision": "precision_fatal",
}


def is_fatal() -> Column:
    """Return the collision label: 1 if fatal, otherwise 0, including when severity is null."""
    return binary_label(col("collision_severity"), FATAL_SEVERITY)


def is_held_out(first_year: int) -> Column:
    """Return whether a collision is from `first_year` or later, or has a null year."""
    return coalesce(col(YEAR) >= first_year, lit(True))
