"""Small edge-case tables. All rows, including the corrupted text, are synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa

from tests import support

LASSO = "Lasso Logistic Regression"
FOREST = "Random Forest"
HOT_KEY = "20240E0000002"
KEYS = [
    HOT_KEY,
    "",
    " ",
    "a",
    "A",
    "a ",
    "NA",
    "null",
    "007",
    'q"uo,te',
    "line\nbreak",
    "back\\",
]
KEYS += ["é", "￮", "😀", "#1", *(f"K{i}" for i in range(110))]

NUMBERS = [
    "-1.5",
    " 2.25 ",
    "+.5",
    "7.",
    "1e2",
    "-3E-1",
    "-1",
    "0",
    "52.25",
    "1e999",
    "1d",
    "NaN",
]
NUMBERS += [
    "Infinity",
    "",
    " ",
    ".",
    "1,5",
    "0x10",
    "1_0",
    "\t1",
    "1\n",
    "١",
    "--1",
    "1e",
    None,
]
DATES = [
    "6/1/2024",
    "07/01/2024",
    "29/02/2024",
    "29/02/2023",
    "31/04/2021",
    "01/01/0001",
    "-1",
]
DATES += [
    "10/10/1582",
    "29/02/1900",
    "31/12/9999",
    "01/01/0000",
    "0/1/2024",
    "1/13/2024",
    "",
]
DATES += ["1/1/24", "2024-01-06", " 6/1/2024", "6/1/2024\n", "001/1/2024", None]
TIMES = [
    "0:0",
    "05:59",
    "6:00",
    "9:5",
    "10:00",
    "15:59",
    "16:00",
    "19:59",
    "20:00",
    "23:59",
    "",
]
TIMES += [
    "24:00",
    "12:60",
    "009:05",
    "08:15:00",
    " 07:40",
    "07:40\n",
    "-1",
    "٠٧:٤٠",
    None,
]
SCORES = [0.0, -0.0, 1.0, 0.5, 0.5, 0.5, 0.15, 0.3, 0.7, 0.1 + 0.2, 1e-300, 0.95]
BAD_SCORES = [None, math.nan, -1.0, 1.0000001, math.inf]
START = datetime(2024, 12, 29, 23, 59, 59, tzinfo=UTC)

FEATURES = [
    "longitude",
    "latitude",
    "n_pedestrians",
    "mean_engine_cc",
    "number_of_vehicles",
]
FEATURES += [
    "speed_limit_1",
    "speed_limit_-1",
    "speed_limit_missing",
    "Speed_limit_1",
    "stray",
]
FEATURES += [
    "speed_limit",
    "junction_detail_1",
    "junction_detail_historic_1",
    "month_1 ",
]
FEATURES += [
    "share_escooter_0.0",
    "mean_casualty_imd_1.5",
    "time_band_unknown",
    "roadXtype_1",
]
COEFFICIENTS = [0.0, 0.5, 0.5, -0.5, 1e-300, 1.25]

FIELDS = [
    "1",
    "2",
    "3",
    "3.0",
    " 4 ",
    "1e1",
    "2.5",
    "-1",
    "2147483648",
    "9223372036854775808",
    "",
]
FIELDS += [
    "NA",
    '"NA"',
    '""',
    " NA",
    '"1"',
    '"a,b"',
    '"say ""hi"""',
    "two",
    "#N/A N/A",
    "1e999",
]
MALFORMED_LINES = ['"open,1', 'a"b,1', '"a"b,1', '"a" ,1', '"a""']


def tables(template_dir: str) -> dict[str, pa.Table]:
    """Build the edge-case tables using the schemas of the tables in `template_dir`."""
    schemas = {name: support.read(template_dir, name).schema for name in support.TABLES}
    rng = random.Random(5)
    child_keys = [*KEYS[:100], None, "orphan", "late"]

    def make_record(table: str, key: str | None, **overrides) -> dict:
        pools = {
            pa.string(): ["x", "", "-1", None],
            pa.float64(): [0.5, -1.0, math.nan, None],
        }
        record = {
            field.name: rng.choice(pools.get(field.type, [1, 2, 3, 3, -1, None]))
            for field in schemas[table]
        }
        text_pools = {
            "longitude": NUMBERS,
            "latitude": NUMBERS,
            "date": DATES,
            "time": TIMES,
        }
        record |= {name: rng.choice(pool) for name, pool in text_pools.items()}
        year = rng.choice([2021, 2022, 2023, 2023, 2024, 2025, None])
        return record | {"collision_index": key, "collision_year": year} | overrides

    def make_child_rows(table: str) -> list[dict]:
        rows = [make_record(table, rng.choice(child_keys)) for _ in range(250)]
        # One flag in this many rows gives a share that prints in scientific notation by default.
        hot_key_rows = [
            make_record(table, HOT_KEY, escooter_flag=int(not i)) for i in range(7000)
        ]
        return rows + rows[:20] + hot_key_rows

    updates = [
        make_record(
            "collision_update",
            rng.choice([*KEYS[:25], None, None, "late", "new"]),
            update_id=update_id,
            received_at=START + timedelta(days=rng.randrange(3)),
        )
        for update_id in range(70)
    ]
    table_rows = {
        "collision": [
            make_record("collision", key, number_of_casualties=2) for key in KEYS
        ],
        "casualty": make_child_rows("casualty"),
        "vehicle": [
            row | {"engine_capacity_cc": None} for row in make_child_rows("vehicle")
        ],
        "collision_update": updates + updates[::3] + updates[:1] * 40,
        "csv_line": _make_csv_lines(rng, schemas),
        "analysis_run": [_make_run(run_id) for run_id in (1, 2, 3, 5)],
        "run_feature": [
            row for run_id in (1, 2, 3, 4) for row in _make_features(rng, run_id)
        ],
        "search_candidate": _make_candidates(rng),
        "score_log": _make_scores(rng),
    }
    return {
        name: pa.Table.from_pylist(rows, schemas[name])
        for name, rows in table_rows.items()
    }


def _make_run(run_id: int) -> dict:
    categorical = [
        "junction_detail_historic",
        "junction_detail",
        None,
        "speed_limit",
        "road_type",
    ]
    return {
        "run_id": run_id,
        "finished_at": START - timedelta(days=run_id not in (2, 3)),
        "train_rows": 100,
        "train_fatal": 10 * run_id,
        "intercept": -0.3,
        "numeric_features": ["longitude", "speed_limit_missing", None][:run_id],
        "categorical_features": categorical[: 2 * run_id - 2],
    }


def _make_features(rng: random.Random, run_id: int) -> list[dict]:
    names = FEATURES + FEATURES[:7] + [f"loose{i}" for i in range(5 * run_id)]
    return [
        {
            "run_id": run_id,
            "slot": slot,
            "feature": name,
            "coefficient": 0.0 if run_id == 1 else rng.choice(COEFFICIENTS),
            "importance": rng.choice([0.0, 0.1, 0.2, 0.3]),
            "center": rng.choice([None, 0.75, 1.5, 1.5]),
            "spread": rng.choice([None, 0.0, 2.0, 2.0, 0.5]),
        }
        for slot, name in enumerate(names)
    ]


def _make_candidates(rng: random.Random) -> list[dict]:
    failed = [[], [0.9, None], [None]]
    near_ties = [
        [0.1, 0.2, 0.3],
        [0.3, 0.2, 0.1],
        [0.2 + 7e-13],
        [0.2 + 14e-13],
        [0.1],
        [0.0],
    ]
    return [
        {
            "run_id": run_id,
            "model": model,
            "candidate_no": candidate_no,
            "params": (
                {"c": 10.0**-candidate_no}
                if model == LASSO
                else {"max_depth": candidate_no}
            ),
            "fold_recalls": rng.choice(failed if run_id == 2 else failed + near_ties),
        }
        for run_id in (1, 2, 3, 5, 6)
        for model in (LASSO, FOREST)
        for candidate_no in range(8)
    ]


def _make_scores(rng: random.Random) -> list[dict]:
    sizes = {
        (1, LASSO): 400,
        (1, FOREST): 400,
        (2, LASSO): 60,
        (2, FOREST): 60,
        (3, LASSO): 1,
    }
    sizes |= {
        (4, LASSO): 40,
        (4, FOREST): 40,
        (3, "random forest"): 7,
        (3, "../odd [name]*"): 3,
    }
    model_keys = [model_key for model_key, size in sizes.items() for _ in range(size)]
    rows = [
        {
            "score_id": score_id,
            "run_id": run_id,
            "model": model,
            "collision_index": rng.choice([*KEYS, None, None, "orphan"]),
            "score": rng.choice([*SCORES, *BAD_SCORES, *[rng.random()] * 20]),
            "scored_at": START
            + timedelta(seconds=rng.choice([0, 1, 604_800, 604_801])),
        }
        for score_id, (run_id, model) in enumerate(model_keys)
    ]
    hot_key_row = rows[0] | {"score_id": -1, "collision_index": HOT_KEY, "score": 0.5}
    return rows + rows[::7] + [hot_key_row] * 300


def _make_csv_lines(rng: random.Random, schemas: dict[str, pa.Schema]) -> list[dict]:
    def make_lines(header: list[str]) -> list[str]:
        keys = ["a", "a", '"a"', "A", "b", "1e5", "NA", ""]
        lines = [
            ",".join(rng.choice(keys if "index" in name else FIELDS) for name in header)
            for _ in range(12)
        ]
        long_field = '"' + 'x,""' * 20_000 + '"'
        return [
            *lines,
            lines[0],
            lines[1] + ",extra",
            "a",
            "",
            ",",
            " ",
            long_field,
            *MALFORMED_LINES,
        ]

    headers = {
        name: schemas[name].names for name in ("collision", "casualty", "vehicle")
    }
    files = {
        ("whole", f"{name}.csv"): [",".join(cols), *make_lines(cols)]
        for name, cols in headers.items()
    }
    for name, header in headers.items():
        header = [
            *rng.sample(header, len(header) - 2),
            "date",
            "collision_index",
            "",
            "a,b",
        ]
        files["shuffled", f"{name}.csv"] = [
            ",".join(f'"{col}"' for col in header),
            *make_lines(header),
        ]
    files |= {
        ("broken", "collision.csv"): ['"collision_index,date', "a,b"],
        ("broken", "casualty.csv"): ["", "a,b"],
        ("broken", "vehicle.csv"): [None, "a,b"],
        ("sparse", "collision.csv"): [",".join(headers["collision"])],
        ("sparse", "vehicle.csv"): [None, ""],
        ("misnamed", "Vehicle.CSV"): [
            "whole,big,fraction,word,none,collision_index",
            "+1,9223372036854775807,1,1,NA,5",
            '" 2 ",9223372036854775808,1.,one',
        ],
    }
    return [
        {"folder": folder, "file_name": name, "line_no": line_no, "line_text": text}
        for (folder, name), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
