"""Test data builders and a fault-injection helper."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fareweather.sources.warehouse import Table, Warehouse

MILES_PER_KM = 0.621371

_TIMESTAMP_TYPE = pa.timestamp("us")
TRIP_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "vendorid": pa.int64(),
        "tpep_pickup_datetime": _TIMESTAMP_TYPE,
        "tpep_dropoff_datetime": _TIMESTAMP_TYPE,
        "passenger_count": pa.int32(),
        "trip_distance": pa.float64(),
        "store_and_fwd_flag": pa.string(),
        "pulocationid": pa.int64(),
        "dolocationid": pa.int64(),
        "payment_type": pa.int64(),
        "fare_amount": pa.float64(),
        "tip_amount": pa.float64(),
        "tolls_amount": pa.float64(),
    }
)
REISSUE_SCHEMA = pa.schema(
    {
        field.name: field.type
        for field in reversed(TRIP_SCHEMA)
        if "flag" not in field.name
    }
    | {"passenger_count": pa.float64(), "airport_fee": pa.float64()}
)
_INPUT_SCHEMAS = {
    "trips": ("taxi_trips", TRIP_SCHEMA),
    "reissues": ("taxi_reissues", REISSUE_SCHEMA),
    "files": (
        "weather_files",
        {"file_path": pa.string(), "landed_at": _TIMESTAMP_TYPE, "body": pa.string()},
    ),
    "archive": (
        "weather_obs",
        {
            "file_path": pa.string(),
            "landed_at": _TIMESTAMP_TYPE,
            "dt": pa.int64(),
            "weather": pa.list_(
                pa.struct({"main": pa.string(), "description": pa.string()})
            ),
            "main": pa.struct({"temp": pa.float64(), "humidity": pa.int32()}),
            "wind": pa.struct({"speed": pa.float64()}),
        },
    ),
    "zones": (
        "taxi_zones",
        {
            "location_id": pa.int64(),
            "zone_name": pa.string(),
            "district": pa.string(),
            "is_airport": pa.bool_(),
        },
    ),
    "payments": (
        "payment_types",
        {"payment_type_id": pa.int64(), "payment_type_desc": pa.string()},
    ),
}
_DEFAULT_LOOKUPS = {
    "zones": [
        {
            "location_id": 1,
            "zone_name": "Quay, Old",
            "district": "Harbour",
            "is_airport": False,
        },
        {
            "location_id": 2,
            "zone_name": "Aérogare",
            "district": "Plain",
            "is_airport": True,
        },
        {
            "location_id": 3,
            "zone_name": "Quay, Old",
            "district": None,
            "is_airport": None,
        },
        {
            "location_id": 4,
            "zone_name": None,
            "district": "Harbour",
            "is_airport": False,
        },
    ],
    "payments": [
        {"payment_type_id": 1, "payment_type_desc": "Credit card"},
        {"payment_type_id": 2, "payment_type_desc": "Cash"},
        {"payment_type_id": 5, "payment_type_desc": "Unknown"},
    ],
}


def to_datetime(timestamp: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def to_epoch_seconds(timestamp: str | datetime) -> int:
    return int(to_datetime(timestamp).replace(tzinfo=UTC).timestamp())


def trip(
    pickup: str | datetime = "2022-01-03 08:00:00",
    minutes: float = 10,
    km: float = 3,
    **columns,
) -> dict:
    """Build a raw trip record with valid defaults, which the arguments can override."""
    return {
        "source_file": "trips_2022-01.parquet",
        "vendorid": 1,
        "tpep_pickup_datetime": to_datetime(pickup),
        "tpep_dropoff_datetime": to_datetime(pickup) + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": km * MILES_PER_KM,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 20.0,
        "tip_amount": 3.0,
    } | columns


def document(
    observed: str | datetime = "2022-01-03 08:00:00",
    condition: str | None = "Clear",
    temp: object = 5.5,
    wind: object = 2.0,
    **fields,
) -> dict:
    return {
        "dt": to_epoch_seconds(observed),
        "weather": [{"main": condition, "description": "as seen"}],
        "main": {"temp": temp, "humidity": 60},
        "wind": {"speed": wind},
    } | fields


def make_weather_files(*bodies: dict | str | None, first: int = 0) -> list[dict]:
    """Build one weather file row per body, numbered from ``first`` so paths sort by arrival."""
    return [
        {
            "file_path": f"weather/{index:05d}/weather_20220103_080000.json",
            "landed_at": to_datetime("2022-01-03 09:00:00.5") + timedelta(hours=index),
            "body": json.dumps(body) if isinstance(body, dict) else body,
        }
        for index, body in enumerate(bodies, first)
    ]


def make_archive_rows(*documents: dict) -> list[dict]:
    return [
        {
            "file_path": f"archive/{index:05d}.json",
            "landed_at": to_datetime("2022-01-01"),
            **fields,
        }
        for index, fields in enumerate(documents)
    ]


def write_inputs(folder: Path, **rows: Sequence[dict]) -> str:
    """Write all six input tables to ``folder``. Lookups have default rows; others default to empty."""
    append_inputs(
        folder,
        **({input_name: [] for input_name in _INPUT_SCHEMAS} | _DEFAULT_LOOKUPS | rows),
    )
    return str(folder)


def append_inputs(folder: Path | str, **rows: Sequence[dict]) -> None:
    """Append one Parquet part file to each of the named tables."""
    for input_name, records in rows.items():
        table_name, schema = _INPUT_SCHEMAS[input_name]
        table_dir = Path(folder, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(records), pa.schema(schema)), part_path
        )


@contextmanager
def stopped(table: Table, published: bool = False) -> Iterator[None]:
    """Inject a failure when ``table`` is published, and assert that the block raises.

    The failure occurs just before publishing, or just after if ``published`` is set.
    """
    original_publish = Warehouse.publish

    def failing_publish(self, draft, *args, **kwargs):
        if published or draft.table.name != table.name:
            original_publish(self, draft, *args, **kwargs)
        if draft.table.name == table.name:
            raise ConnectionError(f"stopped at {table.name}")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=table.name
    ):
        patch.setattr(Warehouse, "publish", failing_publish)
        yield
