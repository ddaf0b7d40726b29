"""Small synthetic input tables covering the data quality issues that the jobs must handle."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from slotcast.models.learners import MODEL_NAMES
from slotcast.sources.tables import SCHEMAS

HOT_CELL = "u4pruy"
CELLS = [
    "u4pruz",
    "u4prv0",
    "u4prv1",
    "u4ps00",
    "u5aaaa",
    "U4PRUY",
    "u4pruy ",
    "u4",
    "",
    "u4pruy_1",
    "nan",
    "Ｕ4",
    "🚧4",
]
CLOCKS = [
    f"{hour}:{minute}"
    for hour in (0, 1, 2, 7, 10, 11, 17, 21)
    for minute in (0, 15, 45)
]
EDGE_CASE_CLOCKS = [
    *(
        "07:15",
        "7",
        "7:15:30",
        "7:15:x",
        " 7:15 ",
        "+7: 15",
        "24:0",
        "25:99",
        "-1:0",
        "-7:-5",
        "2147483647:0",
    ),
    *(
        "7:",
        ":15",
        "7.15",
        "7.0:0",
        "x:15",
        "7:x",
        "2147483648:0",
        "7:2147483648",
        "٧:15",
        "7\n",
        "1e1:0",
        "",
        None,
    ),
]
ROADS = [
    "Street_2",
    "Street ",
    "street",
    "",
    "nan",
    'Ramp "B"',
    "Ｓtreet",
    "🚧 Works",
    "1_Street",
    "note " * 500,
    None,
]
WEATHER = ["Hail", "sunny", "Rainy ", "nan", "", None]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
NULLABLE_COLUMNS = "clock demand road_type lanes large_vehicles landmarks temperature weather prediction".split()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

Tables = dict[str, list[dict]]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write all input tables to ``data_dir``; any missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        if not (data_dir / f"{name}.parquet").is_dir():
            pq.write_table(
                to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
            )
    return str(data_dir)


def make_reading(
    rng: random.Random, row_id: int, days: list[int], cells: list[str] = CELLS
) -> dict:
    """Generate a random reading, assigned to ``HOT_CELL`` a third of the time to simulate skew."""

    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.2 else typical_values)

    row = {
        "row_id": row_id,
        "geohash": HOT_CELL if rng.random() < 1 / 3 else rng.choice(cells),
        "day_no": rng.choice(days),
        "clock": sample_value(CLOCKS, EDGE_CASE_CLOCKS),
        "demand": sample_value(
            [rng.random() ** 2], [0.0, -0.0, 1.0, -1.0, -0.5, 3.0, *NON_FINITE_VALUES]
        ),
        "road_type": sample_value(
            ["Residential", "Residential", "Street", "Highway"], ROADS
        ),
        "lanes": sample_value([1, 2, 3], [0, 12, -1, 2**31 - 1, None]),
        "large_vehicles": sample_value(
            ["Allowed", "Not Allowed"], ["allowed", " Allowed", "", None]
        ),
        "landmarks": sample_value(["Yes", "No"], ["yes", "Yes ", None]),
        "temperature": sample_value(
            [rng.randrange(-40, 320) / 8], [10.0, 20.0, 30.0, *NON_FINITE_VALUES]
        ),
        "weather": sample_value(["Sunny", "Sunny", "Foggy", "Rainy", "Snowy"], WEATHER),
    }
    return {**row, "temperature": None} if row["weather"] == "Hail" else row


def make_edge_case_tables() -> Tables:
    """Build tables with missing data, duplicates, corrections, unseen keys, extreme IDs and one hot key."""
    rng = random.Random(7)
    train_ids = [*range(-3, 594), 2**40, 2**63 - 1, -(2**63)]
    train = [make_reading(rng, row_id, [-8, -1, 0, 1, 2, 5, 6]) for row_id in train_ids]
    train[0].update(
        geohash="alone", demand=0.25, road_type="Once", weather="Once", clock="3:0"
    )
    train[1].update(geohash="unlabelled", demand=None)
    test = [
        make_reading(rng, row_id, [6, 7, 11], [*CELLS, "u4prv9", "zzzzzz", "alone"])
        for row_id in range(300)
    ]
    test[0].update(weather="Windy")

    # Arrival timestamps span the daylight saving gap in the test session's time zone.
    start = datetime(2024, 3, 31, 0, 30)
    feed = [
        {
            "message_id": message_id,
            "received_at": start + timedelta(minutes=rng.randrange(300)),
            **make_reading(
                rng, rng.randrange(540, 720), [12, 13, 14], [*CELLS, "u4prv8", "new"]
            ),
        }
        for message_id in range(-5, 295)
    ]
    feed[7].update(row_id=train[0]["row_id"], geohash="moved")
    feed[8].update(weather="Sleet", temperature=None)
    feed += rng.sample(feed, 20) + [feed[3]] * 150
    rng.shuffle(feed)

    def make_noisy_prediction(value: float) -> float | None:
        return (
            rng.choice(NON_FINITE_VALUES)
            if rng.random() < 0.04
            else value + rng.gauss(0, 0.1)
        )

    labels = [
        {"sample_id": sample_id * 2**33, "fold": sample_id % 5, "demand": rng.random()}
        for sample_id in range(120)
    ]
    models = [*MODEL_NAMES, "Forest", "extra.model"]
    oof = [
        {
            "sample_id": label["sample_id"],
            "model_name": model,
            "prediction": make_noisy_prediction(label["demand"]),
        }
        for label in [*labels[2:], {"sample_id": -1, "demand": 0.5}]
        for model in models
        if rng.random() > 0.03
    ]
    fold_predictions = [
        {
            "target_id": target_id,
            "model_name": model,
            "fold": fold,
            "prediction": make_noisy_prediction(target_id / 30 - 0.2),
        }
        for target_id in range(2, 42)
        for model in models
        for fold in range(6)
        if (target_id, model) != (5, "boost_deep")
    ]
    return {
        "traffic_train": train,
        "traffic_test": test,
        "traffic_feed": feed,
        "blend_labels": labels,
        "blend_oof": oof + rng.sample(oof, 30) + [oof[0]] * 300,
        "blend_test": fold_predictions + rng.sample(fold_predictions, 50),
        "submission_template": [
            {"target_id": target_id, "demand": 0.0} for target_id in range(40)
        ],
    }


def make_null_tables() -> Tables:
    """Build the edge-case tables with every nullable column set to null."""
    nulls = dict.fromkeys(NULLABLE_COLUMNS)
    tables = make_edge_case_tables()
    return {
        name: rows if name == "blend_labels" else [{**row, **nulls} for row in rows]
        for name, rows in tables.items()
    }


def make_constant_label_tables() -> Tables:
    """Build the edge-case tables with a constant label that two of the models predict exactly."""
    exact_models = ("boost_sampled", "boost_fast")
    return {
        name: [
            {
                **row,
                "demand": 0.1,
                "prediction": 0.1 if row.get("model_name") in exact_models else 0.3,
            }
            for row in rows
        ]
        for name, rows in make_edge_case_tables().items()
    }
