"""A small dataset covering edge cases that the sample data lacks.

All data is synthetic, including the deliberately malformed JSON.
"""

import hashlib
import json
import math
import random
from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from barograph.schemas import VARIABLES
from barograph.sources.dataset import TABLE_SCHEMAS
from tests.builders import (
    make_arrow_table,
    time_at,
    make_curated_row,
    make_document,
    file_name,
    make_location,
    make_log_entry,
    object_key,
    make_raw_object,
    make_response,
    make_submission,
)

LOCATION_COORDINATES = {
    "007": (10, 179.99),
    "São Brás": (10, -179.95),
    "a/b=c": (10.1, -179.95),
    "a,b+c_d": (10.5, 180),
    "o'clock \\ ${env:HOME}": (10.5, -180),
    "100% {wet} [*?]": (90, 10),
    "a%2Fb": (90, -70),
    "Twin": (89.9, 110),
    "twin ": (-33.3, -7.5),
    "\uff5e:wide": (-33.3, -7.5),
    "\U0001f327 rain": (-0.5, 7.5),
    "Nowhere": (95, 400),
}
LOCATION_NAMES = [*LOCATION_COORDINATES, "Retired"]

MALFORMED_PAYLOADS = [
    "",
    "null",
    "[{}]",
    "{} {}",
    '{}],"x":[{}',
    '{"hourly":{"time":["2025-01-01T00:00"],"temperature_2m":[1.0]}} trailing',
    '{"hourly":{"time":["2025-01-01T00:00"],"temperature_2m":[1.',
    "{'hourly':{}}",
    '{"a":01}',
]
EDGE_CASE_DOCUMENTS = [
    "{}",
    ' {\n"error": true, "reason": "wartung \U0001f527", "seal": [1], "mismatch": "x"}\n',
    '{"hourly":null}',
    '{"hourly":[]}',
    '{"hourly":""}',
    '{"hourly":{}}',
    '{"a.b":[[1,{"c":[null]}],{"c":2}],"a":{"b":"x","generationtime_ms":1},"":{"":[]}}',
    make_document([]),
    make_document(None, time=["2025-01-01T00:00"], pressure_msl=[1000, 1001.5]),
    make_document([1.0], time=None),
    make_document([1.0], time=[20250101]),
    make_document([1.0], time=[None, "2025-01-01T00:00", {"2": ":"}]),
    make_document([1.0], time="2025-01-01T00:00"),
    make_document(["1.0"]),
    make_document(["NaN"]),
    make_document([True]),
    make_document([1.0], precipitation={"mm": 1}),
    make_document([None, None]),
    make_document([1, -0.0, 3], time=["2025-01-01T00:00"]),
    make_document(
        [4.5], time=["2025-01-01T23:00", "2025-01-02T00:00"], cloud_cover=["low"]
    ),
    make_document(
        [1, 2, 3],
        time=["2025-01-01T05:00", "2025-01-01 05:00:00", "2025-01-01T10:30:00+05:30"],
    ),
    make_document(
        [1, 2, 3, 4], time=["2025-02-30T00:00", "2025-01-01", "2025-01-01T24:00", None]
    ),
    make_document([5, 6], time=["2025-03-09T02:00", "1969-12-31T23:59:59Z"]),
    make_document([7.5]).replace("\\u00b0C", "°F"),
    make_document([8.5]).replace('{"temperature_2m": "\\u00b0C"}', "[]"),
    make_document(
        [0.0] * 7,
        wind_speed_10m=[0.9, 1, 5, 6, 7, None, 9],
        wind_direction_10m=[90, 337.5, 22.5, -45, 720, 10, 337.4],
    ),
]


def _compute_digest(payload: str) -> str:
    canonical = json.dumps(json.loads(payload), sort_keys=True, separators=(",", ":"))
    return hashlib.sha256(canonical.encode()).hexdigest()


def _generate_config(rng: random.Random) -> list[dict]:
    return [
        make_location(
            100 - 7 * i,
            name,
            *coordinates,
            **{v: rng.random() < 0.6 for v in VARIABLES},
        )
        for i, (name, coordinates) in enumerate(LOCATION_COORDINATES.items())
    ]


def _generate_submissions(rng: random.Random) -> list[dict]:
    coordinates = [
        " +1.5 ",
        "-.5",
        "5.",
        "1e2",
        "95",
        "0.0000005",
        "-0.0000005",
        "999.9999994",
    ]
    coordinates += [
        "999.9999995",
        "1e3",
        "",
        "1,5",
        "NaN",
        "1d",
        "0x1",
        "\t1",
        "1\n",
        "1_0",
        None,
    ]
    rows = [
        make_submission(n, f"New {n}", latitude=text)
        for n, text in enumerate(coordinates)
    ]
    for row_id in range(100, 140):
        name = rng.choice([*LOCATION_NAMES, None, "", f"New {row_id}", f"New {row_id}"])
        overrides = {
            "submitted_at": time_at(rng.choice([-600, -500, -499, 3])),
            "longitude": f"{row_id}",
            "precipitation": rng.choice([True, False, False, None]),
        }
        rows.append(make_submission(row_id, name, 100 + row_id // 2, **overrides))
    return rows + rows[::5]


def _generate_response(
    rng: random.Random, name: str, hour: float, attempt: int
) -> dict:
    forecasts = [make_document([float(i), 1.5]) for i in range(24)]
    (bodies,) = rng.choices(
        [forecasts, EDGE_CASE_DOCUMENTS, [*MALFORMED_PAYLOADS, None]], [6, 2, 2]
    )
    overrides = {
        "attempt": attempt,
        "requested_at": time_at(
            hour + rng.choice([0, 0, 1]), seconds=rng.randrange(90)
        ),
        "elapsed_ms": rng.choice([None, 5, 4096, rng.randrange(60_000)]),
        "http_status": rng.choice([200] * 6 + [399, 400, 429, None]),
    }
    return make_response(0, name, time_at(hour), rng.choice(bodies), **overrides)


def _generate_responses(rng: random.Random) -> list[dict]:
    rows = [
        _generate_response(rng, name, hour, attempt)
        for hour in (0, 1, 1.5, 20, 24, 25, 40, 50, 500, 1000)
        for name in LOCATION_NAMES
        for attempt in rng.choice([(), (1,), (1,), (1,), (1, 2), (1, 1, 2), (2,), (3,)])
    ]
    for response_id, row in zip(rng.sample(range(10_000), len(rows)), rows):
        row["response_id"] = response_id
    return rows + rows[::7]


def _generate_raw_objects(rng: random.Random) -> list[dict]:
    payloads = [
        *MALFORMED_PAYLOADS,
        *EDGE_CASE_DOCUMENTS,
        *[make_document([n, None, -n]) for n in range(12)],
    ]
    rows = [
        make_raw_object(
            LOCATION_NAMES[i % len(LOCATION_NAMES)], time_at(i * 1.5), payload
        )
        for i, payload in enumerate(payloads)
    ]
    valid_key = object_key("Twin", time_at(2))
    keys = [
        "loose.json",
        "forecast_raw/imported/same.json",
        "forecast_raw/imported/again/same.json",
        valid_key,
        valid_key.replace("month=01", "month=1"),
        valid_key.replace("day=01", "day=32"),
        valid_key.replace("location_name=Twin", "location_name=/location_name=a+b%20c"),
        valid_key.replace("location_name=Twin", "location_name=bad%FF"),
        valid_key.replace("location_name=Twin", "location_name=5% off"),
        valid_key.replace("location_name=Twin", "old_location_name=Twin"),
    ]
    for key in keys:
        stored_at = time_at(rng.choice([2, 2, 3]))
        rows.append(
            {
                "object_key": key,
                "stored_at": stored_at,
                "payload": make_document([2.5, 3.5]),
            }
        )
    return rows


def _generate_log(rng: random.Random, objects: list[dict]) -> list[dict]:
    entries = {
        "by hand.json": (_compute_digest(make_document([0.0, 1.5])), time_at(-24)),
        "x_a_b_202501010000.json": (
            _compute_digest(make_document([1.0, 1.5])),
            time_at(-24, microseconds=-1),
        ),
        "x__202501010000.json": (
            _compute_digest(make_document([2.0, 1.5])),
            time_at(30),
        ),
        "_a_202501010000.json": ("0", time_at(0, microseconds=-1)),
        "x_a_202501012400.json": ("0", time_at()),
        "x_a_202501010000.json\n": ("0", time_at()),
        "x_50%_202412310000.JSON": ("0", time_at()),
        "x_50%_202412310000.json": ("0", time_at()),
        file_name("007", time_at()): ("0", time_at(-90)),
    }
    for row in objects[::2]:
        has_valid_digest = (
            row["payload"] not in MALFORMED_PAYLOADS and rng.random() < 0.7
        )
        delay = timedelta(seconds=rng.choice([-1, 0, 30, 600, 600.000001, 90_000]))
        entries[row["object_key"].rpartition("/")[2]] = (
            _compute_digest(row["payload"]) if has_valid_digest else "0",
            row["stored_at"] + delay,
        )
    return [
        make_log_entry(3 * n, name, *entry)
        for n, (name, entry) in enumerate(entries.items())
    ]


def _generate_manifests(objects: list[dict]) -> list[dict]:
    keys = [row["object_key"] for row in objects]
    unlisted_key = keys.pop()
    near_miss_keys = [
        f" {unlisted_key}",
        f"./{unlisted_key}",
        unlisted_key.replace("/", "//"),
    ]
    non_file_keys = ["forecast_raw", "..", "x" * 300]
    key_lists = [
        keys[:30],
        [*keys[20:], ""],
        [],
        keys[:1] * 2,
        near_miss_keys + non_file_keys,
    ]
    return [
        {
            "manifest_id": n,
            "launched_at": time_at(n),
            "bucket_name": "b",
            "object_keys": ",".join(key_list),
        }
        for n, key_list in enumerate(key_lists)
    ]


def _generate_temperatures(rng: random.Random, celsius: float) -> Iterator[float]:
    """Yield a random walk with occasional constant runs near the stuck-value length threshold."""
    while True:
        celsius = round(celsius + rng.uniform(-1, 1), 1)
        yield from [celsius] * rng.choice([1] * 30 + [11, 12, 13])


def _generate_capture(
    rng: random.Random, name: str | None, capture_hour: float | None, hours: range
):
    initial_celsius = rng.choice([-2, 0, 2, 19])
    for hour, celsius in zip(hours, _generate_temperatures(rng, initial_celsius)):
        anomalies = [
            None,
            math.nan,
            math.inf,
            -math.inf,
            99.9,
            celsius + 10,
            celsius - 15,
            0.0,
        ]
        (n_copies,) = rng.choices([0, 1, 2], [2, 96, 2])
        for _ in range(
            n_copies if capture_hour is None or hour > capture_hour - 24 else 0
        ):
            (valid_time,) = rng.choices(
                [time_at(hour), time_at(hour + 0.5), None], [990, 5, 5]
            )
            value = rng.choice(anomalies) if rng.random() < 0.03 else celsius
            yield make_curated_row(
                name, capture_hour and time_at(capture_hour), valid_time, value
            )


def _curated(rng: random.Random) -> list[dict]:
    rows = []
    for i, name in enumerate([*LOCATION_NAMES[1:], None]):
        # The first two series span several of the blocks that long series are split into.
        hours = range(-420, 60) if i < 2 else range(-30, 40)
        for capture_hour in (
            -400,
            -336,
            -170,
            -73,
            -49,
            -47.5,
            -24,
            -1,
            2,
            30,
            200,
            None,
        ):
            if rng.random() < 0.7:
                rows += _generate_capture(rng, name, capture_hour, hours)
    rows.append(make_curated_row("Twin", time_at(-490_000), time_at(-489_990), -1.0))
    rows.append(
        make_curated_row("Twin", time_at(2), time_at(1), 1.0)
        | {"valid_month": 2, "valid_day": 30}
    )
    return rows + rows[::50]


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> None:
    """Write all seven tables with their rows shuffled."""
    rng = random.Random(seed)
    objects = _generate_raw_objects(rng)
    tables = {
        "ingestion_config": _generate_config(rng),
        "config_submissions": _generate_submissions(rng),
        "fetch_responses": _generate_responses(rng),
        "ingestion_log": _generate_log(rng, objects),
        "raw_objects": objects,
        "load_manifests": _generate_manifests(objects),
        "curated_forecasts": _curated(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    write_dataset(data_dir, **tables)


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
