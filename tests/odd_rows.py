"""A small synthetic test dataset of boundary values, nulls, duplicates and malformed files."""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.builders import (
    make_archive_rows,
    to_datetime,
    document,
    to_epoch_seconds,
    make_weather_files,
    trip,
)

_NAN = float("nan")

_BOUNDARY_TRIPS = [
    *(trip(km=km) for km in (-1, 0, 0.001, 2, 2.001, 5, 5.001, 99.999, 100, _NAN)),
    *(trip(minutes=minutes) for minutes in (-5, 0, 1 / 60, 5, 299.99, 300, 1440)),
    *(
        trip(fare_amount=fare)
        for fare in (-0.01, 0.0, 499.99, 500.0, None, _NAN, float("inf"))
    ),
    *(trip(tip_amount=tip) for tip in (None, -2.0, 0.0, 2.4, 900.0)),
    *(trip(payment_type=code) for code in (None, 0, 2, 5, 9)),
    *(trip(passenger_count=count) for count in (None, -1, 0, 96)),
    trip(fare_amount=0.0, tip_amount=None),
    trip(trip_distance=None),
    trip(tpep_pickup_datetime=None),
    trip(tpep_dropoff_datetime=None),
    # Sub-second trips are valid only if they cross a whole-second boundary.
    trip("2022-01-03 08:00:00.9", minutes=0.2 / 60),
    trip("2022-01-03 08:00:00.1", minutes=0.8 / 60),
]

_EDGE_CASE_TIME_TRIPS = [
    trip("1969-12-31 23:59:59.5"),
    trip("2002-07-01 12:00:00"),
    trip("2021-12-31 23:59:59.999999"),
    trip("2022-01-01 00:00:00"),
    trip("2022-03-13 02:30:00"),
    trip("2022-03-31 23:59:59", minutes=200),
    trip("2022-04-01 00:00:00", minutes=60),
    trip("2022-04-01 01:00:00"),
    trip("2023-12-31 23:59:59", source_file="trips_2023-12.parquet"),
    trip("2024-01-01 00:00:00", source_file="trips_2023-12.parquet"),
    # Boundaries of the three-hour validity window of the 2022-05-02 06:20 observation.
    *(
        trip(f"2022-05-02 {time}")
        for time in ("06:19:59.9", "06:20", "09:20", "09:20:00.000001")
    ),
]

_EDGE_CASE_FILE_TRIPS = [
    trip(source_file="trips_2022-02.parquet", fare_amount=-1.0),
    trip(source_file="trips_2022-13.parquet"),
    trip(source_file="a folder/with=50% 'odd' name.csv"),
    trip(source_file="trips_[é]*_2023-01.parquet"),
    trip(source_file=""),
    trip("2022-06-06 18:00:00", source_file="trips_2022-06.parquet", pulocationid=4),
]

_REFUND_TRIPS = [
    *[trip("2022-02-07 17:00:00", vendorid=None, dolocationid=None)] * 2,
    *[trip("2022-02-07 17:00:00", vendorid=None, dolocationid=None, fare_amount=-20.0)]
    * 3,
    trip("2022-02-07 17:00:00", fare_amount=-19.0),
    trip(tpep_pickup_datetime=None, fare_amount=-20.0),
]

# Exactly at the two segment thresholds, but only after rounding.
_CUSTOMER_TRIPS = [
    *[trip(passenger_count=7, pulocationid=None, fare_amount=33.3, tip_amount=3.996)]
    * 5,
    *[trip(passenger_count=8, pulocationid=999, fare_amount=28.3, tip_amount=2.83)] * 2,
]


def _generate_trips(count: int) -> list[dict]:
    rng = random.Random(1)
    return [
        trip(
            to_datetime("2022-01-03")
            + timedelta(weeks=rng.randrange(20), minutes=rng.randrange(1440)),
            minutes=rng.randrange(1, 90),
            km=rng.uniform(0.5, 12),
            source_file=rng.choice(["trips_2022-01.parquet", "trips_2023-01.parquet"]),
            passenger_count=rng.choice([1, 2]),
            pulocationid=rng.choice([1, 2, 3, 998, None]),
            dolocationid=rng.choice([1, 2, 3, 4, None]),
            payment_type=rng.choice([1, 1, 2]),
            fare_amount=rng.randrange(10, 120) / 2,
            tip_amount=rng.choice([None, 0.0, 2.5, 4.0, 7.25]),
        )
        for _ in range(count)
    ]


def _generate_documents(count: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    return [
        document(
            to_datetime("2022-01-03")
            + timedelta(weeks=rng.randrange(17), minutes=20 * rng.randrange(72)),
            rng.choice(
                ["Clear", "Clouds", "Rain", "Drizzle", "Thunderstorm", "Snow", None]
            ),
            temp=rng.choice([None, -3.5, 0.0, 12.25, 288.15]),
            wind=rng.choice([None, 0.0, 4.99, 5.0, 10.0]),
        )
        for _ in range(count)
    ]


_EDGE_CASE_DOCUMENTS = [
    document(),
    document(),
    document(temp=None),
    document("2022-05-02 06:20:00", "Snow"),
    document("1970-01-01 00:00:00"),
    document("1969-12-31 23:30:00"),
    document("2024-02-09 03:22:17"),
    *(
        document("2022-07-01 10:00:00", condition)
        for condition in ("rain", " Rain", "Éclaircies", "")
    ),
    document("2022-07-02 10:00:00", weather=[]),
    document("2022-07-02 11:00:00", weather=None, main=None),
    document("2022-07-02 12:00:00", weather=[None, {"main": "Rain"}]),
    document(
        "2022-07-02 13:00:00", weather=[{"main": "Mist", "description": "é" * 101}]
    ),
    # Gaps of exactly two hours, and of two hours plus one second.
    *(
        document(f"2022-08-01 {time}", "Rain")
        for time in ("01:00:00", "03:00:00", "05:00:01")
    ),
    document(dt=None),
    # Epoch microseconds, which overflow a timestamp when read as seconds.
    *(document(dt=1641196800000000 + offset, temp=offset) for offset in (0, 0, 1)),
]

_MALFORMED_BODIES = [
    None,
    "",
    " \t\r\n",
    "<html>Service is down</html>",
    json.dumps(document())[:-1],
    json.dumps(document()) + " trailing",
    json.dumps(document()) + "," + json.dumps(document()),
    json.dumps(document()) + "]",
    json.dumps([document()]),
    "{'dt': 1641196800}",
    "null",
    "503",
    '"pending"',
    {},
    {"cod": "429", "message": 'too "many" requests: 12 \\'},
    {"DT": to_epoch_seconds("2022-09-01")},
    document(dt=str(to_epoch_seconds("2022-09-01"))),
    document(dt=to_epoch_seconds("2022-09-01") + 0.5),
    document("2022-09-02 00:00:00", temp="5.5"),
    document("2022-09-02 01:00:00", wind=True),
    document("2022-09-02 02:00:00", main={"temp": 3, "humidity": 60.5}),
    document("2022-09-02 03:00:00", weather={"main": "Rain"}),
    document("2022-09-02 04:00:00", weather=[{"main": 500, "description": "kept"}, 7]),
    document(
        "2022-09-02 05:00:00",
        main="none",
        rain={"1h": 1e-3},
        a=[[1, "x"], {"b 2": [None]}],
    ),
    json.dumps(document("2022-09-02 06:00:00"), indent=2, sort_keys=True),
    {
        "timestamp": "2022-03-13 02:30:00",
        "temp": 1,
        "humidity": 5,
        "weather_main": "Snow",
    },
    {
        "timestamp": "2022-02-30 00:00:00",
        "temp": "1",
        "temperature": 2.5,
        "wind_speed": 3,
    },
    {
        "dt": to_epoch_seconds("2022-09-03"),
        "temperature": 9.5,
        "weather_condition": "Rain",
        "humidity": 1.5,
    },
]

_TRIPS = _generate_trips(600)

EDGE_CASE_INPUTS = {
    "trips": [
        *_BOUNDARY_TRIPS,
        *_EDGE_CASE_TIME_TRIPS,
        *_EDGE_CASE_FILE_TRIPS,
        *_REFUND_TRIPS,
        *_CUSTOMER_TRIPS,
        *_TRIPS,
        *[trip("2022-03-07 19:00:00", pulocationid=2, dolocationid=2)] * 40,
    ],
    "reissues": [
        *(row for row in _TRIPS[20:] + _TRIPS[20:30] if "2023" in row["source_file"]),
        *(
            trip(
                "2023-01-05", source_file="trips_2023-01.parquet", passenger_count=count
            )
            for count in (1.9, -0.9, 1e12, _NAN)
        ),
        trip(source_file="trips_2022-06.parquet", km=0),
        trip("2024-01-09", source_file="trips_2024-01.parquet"),
    ],
    "files": make_weather_files(
        *_EDGE_CASE_DOCUMENTS, *_MALFORMED_BODIES, *_generate_documents(300, seed=2)
    ),
    "archive": make_archive_rows(
        *_generate_documents(500, seed=3), *_EDGE_CASE_DOCUMENTS
    ),
}
