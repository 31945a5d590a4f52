"""A small test dataset consisting mostly of edge cases. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import timedelta
from pathlib import Path

from tests.rows import (
    NAN,
    REQUEST_SCHEMA,
    ZONE_SCHEMA,
    arrow_table,
    at,
    feed_row,
    raw_row,
    write_file,
)
from tripledger.schemas import (
    CHARGES,
    DELIVERY_SCHEMA,
    INT,
    RAW_SCHEMA,
    SOURCE_SCHEMA,
    STAGING_SCHEMA,
)

_LOADED_PICKUPS = [
    None,
    "1965-05-05 23:30:00",
    "2021-01-01 22:59:57",
    "2021-01-31 22:59:59.999999",
    "2021-01-31 23:00:00",
    "2021-01-31 23:59:57",
    "2021-02-01 10:00:00",
    "2021-02-28 02:30:00",
    "2021-03-01 23:00:00",
    "2021-03-07 02:30:00",
    "2021-03-14 01:55:00",
    "2021-03-14 02:30:00",
    "2021-11-07 01:30:00",
    "2150-01-01 00:00:00",
]
_PENDING_PICKUPS = [
    "2021-03-20 12:00",
    "2021-10-15 23:00",
    "2021-10-16 22:59:57",
    "2022-01-01 22:59:57",
]
_EDGE_CASE_VALUES = {
    "vendorid": [2, None],
    "passenger_count": [0, 2.5, NAN, None],
    "trip_distance": [0.0, -1.0, 0.7, 5.5, 200.0, 200.01, NAN, None],
    "ratecodeid": [99, NAN, None],
    "store_and_fwd_flag": ["Y", "n", " N", "", "Ｎ", "x" * 3000, None],
    "pulocationid": [2, 3, 4, 999, None],
    "dolocationid": [1, 3, 4, 999, None],
    "payment_type": [2, 2, None],
    "fare_amount": [12.5, 10.1, 10.2, -0.5, -0.2, 0.0, 1000.0, 1000.5, NAN, None],
    "tip_amount": [0.0, -1.0, 9.0, NAN, None],
    "total_amount": [0.0, 20.0, NAN, None],
    "congestion_surcharge": [0.0, NAN, None],
    "airport_fee": [1.25, -1.25, NAN, None],
    "file_month": ["2021-01", "2021-02", "2022-01", "2021-3", " 2021-03", "../x"],
}
_ZONES = [
    (1, "Old Town", "Market, North", "core"),
    (2, "Old Town", "Market, North", "outer"),
    (3, "Éastside", "Airfield", "airport"),
    (4, None, None, None),
    (5, "Hills", "No Trips", "Airport"),
]
_RUN_REQUESTS = [
    ("2021-03-13", "2021-03-13 23:00:00", "2021-03-14 23:00:00"),
    ("2021-03-14", "2021-03-14 02:30:00", "2021-03-14 02:30:05"),
    ("2021-03-19", "2021-03-19 23:00:00", "2021-03-20 23:00:00"),
    ("2021-01-01", "1960-01-01 00:00:00", "2200-01-01 00:00:00"),
    ("2021-01-31", "2021-01-31 23:00:00", "2021-02-01 00:00:00"),
    ("2021-02-01", "2021-02-01 00:00:00", "2021-02-01 00:00:00"),
    ("2021-02-01", "2021-03-01 00:00:00", "2021-01-01 00:00:00"),
    ("2021-02-30", "2021-01-01 00:00:00", "2021-03-01 00:00:00"),
    ("2021-2-01", "2021-01-01T00:00:00", "2021-03-01 24:00:00"),
    ("2021-02-01\n", " 2021-01-01 00:00:00", "2021-03-01 00:00:00.0"),
    (None, "", None),
]


def _generate_trips(
    rng: random.Random, pickups: list[str | None], count: int
) -> list[dict]:
    """Generate feed rows, including some exact duplicates and charge reversals."""
    rows = []
    for _ in range(count):
        pickup = at(rng.choice(pickups))
        pickup = pickup and pickup + timedelta(seconds=rng.choice([0, 0, 3, 5, 8, 14]))
        minutes = rng.choice([10, 10, 10, 10, 25.5, 0, -10, 1440, 1441, None])
        overrides = {
            name: rng.choice(choices)
            for name, choices in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.25
        }
        row = feed_row(pickup, minutes, **overrides)
        reversal = row | {
            name: row[name] and -row[name] for name in (*CHARGES, "total_amount")
        }
        rows += rng.choice([[row]] * 6 + [[row, row], [row, reversal], [reversal]])
    return rows


def _nan_to_none(value: object) -> object:
    return None if isinstance(value, float) and math.isnan(value) else value


def _round_half_up(value: float | None) -> int | None:
    return _nan_to_none(value) and int(
        math.copysign(math.floor(abs(value) + 0.5), value)
    )


def _to_raw_row(row: dict) -> dict:
    raw_values = {
        name: _nan_to_none(row.get(name, row.get(name.replace("_", ""))))
        for name in RAW_SCHEMA.names
    }
    int_values = {
        field.name: _round_half_up(raw_values[field.name])
        for field in STAGING_SCHEMA
        if field.dataType == INT
    }
    return raw_values | int_values | {"trip_period": row["file_month"]}


def _to_resent_row(rng: random.Random, row: dict) -> dict:
    int_values = {
        name: _round_half_up(row[name]) for name in ("passenger_count", "ratecodeid")
    }
    correction = rng.choice(
        [
            {},
            {},
            {"tip_amount": 4.0},
            {"store_and_fwd_flag": None, "passenger_count": 3},
        ]
    )
    return (
        row
        | int_values
        | correction
        | {"delivered_at": at(f"2022-02-0{rng.randint(1, 3)}")}
    )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all input tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    earlier_trips = _generate_trips(rng, _LOADED_PICKUPS, 500)
    pending_trips = _generate_trips(rng, _PENDING_PICKUPS, 150)
    resent_trips = rng.choices(earlier_trips + pending_trips, k=250) + _generate_trips(
        rng, _LOADED_PICKUPS + _PENDING_PICKUPS, 100
    )
    tied_rows = [
        raw_row("2020-12-24 10:00", payment_type=payment) for payment in (1, 2, None)
    ]
    tables = {
        "source_trips": (earlier_trips + pending_trips, SOURCE_SCHEMA),
        "resent_trips": (
            [_to_resent_row(rng, row) for row in resent_trips],
            DELIVERY_SCHEMA,
        ),
        "raw_trip_data": (
            [
                *map(_to_raw_row, earlier_trips[60:]),
                *tied_rows,
                raw_row(trip_period=None),
            ],
            RAW_SCHEMA,
        ),
        "staged_trips": (
            map(_to_raw_row, _generate_trips(rng, ["2021-10-14 23:59:57", None], 30)),
            STAGING_SCHEMA,
        ),
        "taxi_zones": (
            [dict(zip(ZONE_SCHEMA.names, zone, strict=True)) for zone in _ZONES],
            ZONE_SCHEMA,
        ),
        "load_runs": (
            [
                dict(zip(REQUEST_SCHEMA.names, (n, *request), strict=True))
                for n, request in enumerate(_RUN_REQUESTS)
            ],
            REQUEST_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_file(output_dir / f"{name}.parquet", arrow_table(rows, schema))
    return str(output_dir)
