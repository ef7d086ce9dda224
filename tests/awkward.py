"""Generate small, low-cardinality input tables with many ties, duplicates, nulls and boundary values.

All data is synthetic, including the corrupt pages and the malformed timestamps.
"""

import json
import random
from pathlib import Path

from tests.builders import NAN, july_timestamp, write_input

SHARED_VESSEL_ID = "shared"
VESSEL_IDS = [
    SHARED_VESSEL_ID,
    "",
    "Zulu",
    "zulu",
    "ünique",
    "\U0001f6a2",
    "～",
    *(f"v{i}" for i in range(25)),
]

_SEARCHES = [("CARGO", "NLD"), ("CARGO", "NOR"), ("SUPPORT", "NLD"), ("CARRIER", "MLT")]
_POSITIONS = [
    (52.0, 4.0),
    (54.0, 6.0),
    (56.0, 4.0),
    (51.75, 3.75),
    (-0.5, -0.25),
    (10.0, 179.9),
    (10.25, -179.9),
    (10.0, 180.0),
]
_BAD_POSITIONS = [
    (None, 4.0),
    (NAN, 4.0),
    (52.0, NAN),
    (91.0, 181.0),
    (0.0, 0.0),
    (90.0, -180.0),
]
_EVENT_TYPES = (
    ["port_visit"] * 6
    + ["loitering"] * 3
    + ["gap", "encounter", "encounter", "PORT_VISIT", "gap ", None]
)


def _random_timestamp(rng: random.Random):
    """Return a timestamp aligned to six hours, usually near a window or month boundary."""
    return july_timestamp(
        rng.choice([-3, 25, 58, 120, 150, 180]) + rng.randrange(10),
        6 * rng.randrange(4),
    )


def _random_event(rng: random.Random) -> dict:
    event_type = rng.choice(_EVENT_TYPES)
    start = _random_timestamp(rng)
    duration_hours = rng.choice([-6, 0, 0.005, 6, 6, 12, 24, 30, 54, 240])
    lat, lon = rng.choice(_BAD_POSITIONS if rng.random() < 0.1 else _POSITIONS)
    if event_type == "encounter":
        start, duration_hours, (lat, lon) = (
            july_timestamp(rng.randrange(70)),
            6,
            _POSITIONS[0],
        )
    end = july_timestamp(1, duration_hours) - july_timestamp(1) + start
    return {
        "event_id": (
            rng.choice([None, ""]) if rng.random() < 0.05 else f"e{rng.randrange(1200)}"
        ),
        "vessel_id": (
            SHARED_VESSEL_ID
            if rng.random() < 0.33
            else rng.choice([*VESSEL_IDS[:-3], "stranger", None])
        ),
        "event_type": event_type,
        "start_time": None if rng.random() < 0.03 else start,
        "end_time": None if rng.random() < 0.03 else end,
        "lat": lat,
        "lon": lon,
        "dist_from_port_end_km": rng.choice([None, NAN, 1.5]),
        "eez": rng.choice(["Z1", "Z2", "z1", None]),
        "loaded_at": _random_timestamp(rng),
    }


def _random_vessel(rng: random.Random, vessel_id: str) -> dict:
    identifiers = [None, None, None, "", "0000000", *map(str, range(1, 20))]
    return {
        "vessel_id": vessel_id,
        "imo": None if vessel_id == "v1" else rng.choice(identifiers),
        "mmsi": None if vessel_id == "v1" else rng.choice(identifiers),
        "ship_name": rng.choice([None, "", " Padded  ", "Ærø 'quoted'", "long " * 400]),
        "flag": rng.choice(["NLD", "nld", None]),
        "vessel_type_query": rng.choice(_SEARCHES)[0],
        "vessel_type_gfw": rng.choice([None, "", "CARGO", "SUPPORT"]),
        "length_m": rng.choice([None, NAN, 0.0, 120.5]),
        "loaded_at": july_timestamp(200),
    }


def _random_search_entry(rng: random.Random) -> dict | None:
    def random_records(**extra_fields: object) -> list | None:
        last_transmission_dates = [
            None,
            "",
            "junk",
            "2024-01-01T00:00:00Z",
            "2025-07-01T01:00:00+02:00",
            *["2025-07-01T00:00:00Z"] * 5,
        ]
        fields = {
            key: rng.choice([None, "", "a", " A ", "b"])
            for key in ("imo", "ssvid", "shipname", "flag")
        }
        current_record = (
            fields
            | {"transmissionDateTo": rng.choice(last_transmission_dates)}
            | extra_fields
        )
        return rng.choice(
            [None, [], [None], *[[current_record, {"imo": "former"}]] * 7]
        )

    entry = {
        "registryInfo": random_records(
            geartypes=rng.choice([None, [], ["CARGO", "OTHER"]]),
            lengthM=rng.choice([None, 90, 7.5]),
        ),
        "selfReportedInfo": random_records(
            id=rng.choice([None, "newcomer", *VESSEL_IDS])
        ),
        "combinedSourcesInfo": rng.choice([[], [{"vesselId": rng.choice(VESSEL_IDS)}]]),
    }
    return None if rng.random() < 0.02 else entry


def _random_feed_entry(rng: random.Random) -> dict:
    event = _random_event(rng)
    start, end = (
        (
            rng.choice(["", "soon", "2025-11-31T00:00:00Z"])
            if rng.random() < 0.02
            else timestamp and timestamp.isoformat()
        )
        for timestamp in (event["start_time"], event["end_time"])
    )
    position = {key: event[key] for key in ("lat", "lon") if event[key] is not NAN}
    return {
        "id": event["event_id"],
        "type": event["event_type"],
        "start": start,
        "end": end,
        "vessel": event["vessel_id"] and {"id": event["vessel_id"]} or None,
        "position": position,
        "regions": {
            "eez": [event["eez"], "Z9"] if event["eez"] else [],
            "unknown": {"key": 1},
        },
    }


def _random_page(rng: random.Random, page_id: int, entries: list) -> dict:
    body = json.dumps(
        {"total": rng.choice([None, 20, 60]), "entries": entries},
        indent=rng.choice([None, 1]),
    )
    corrupt_bodies = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"entries": null}',
        "<html>",
        body[:-1],
        body + "}",
        f"[{body}]",
    ]
    return {
        "page_id": page_id,
        "fetched_at": july_timestamp(200),
        "http_status": 503 if rng.random() < 0.08 else 200,
        "body": corrupt_bodies[page_id] if page_id < len(corrupt_bodies) else body,
    }


def _random_grid(
    rng: random.Random, cells_per_degree: int, readings: list[float]
) -> list[tuple]:
    """Generate grid readings, with some points exactly on bounding box edges and some not aligned to the stride."""
    points = [(lat, lon) for lat in (50, 52, 53, 54, 54.4, 56) for lon in (2, 3, 4, 6)]
    points += [(9, 178), (10, -180), (11, -179)]
    return [
        (
            july_timestamp(day),
            round((lat + 90) * cells_per_degree),
            (lon + 180) * cells_per_degree,
            float(lat),
            float(lon),
            reading,
        )
        for day in range(-1, 187)
        if day not in (30, 61, 62)
        for lat, lon in points
        if rng.random() > 0.03
        for reading in [
            None if (lat, lon) == (53, 3) else rng.choice([None, NAN, *readings])
        ]
    ]


def write_edge_case_inputs(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables to ``output_dir``."""
    rng = random.Random(seed)
    events = [_random_event(rng) for _ in range(1400)]
    tables = {
        "search_scope": [
            (rank, *search) for rank, search in enumerate(reversed(_SEARCHES), start=1)
        ],
        "vessel_pages": [
            _random_page(
                rng,
                page_id,
                [_random_search_entry(rng) for _ in range(rng.randrange(25))],
            )
            | dict(
                zip(
                    ("query_type", "query_flag"),
                    rng.choice([*_SEARCHES[:3], ("cargo", "NLD")]),
                )
            )
            for page_id in range(35)
        ],
        "event_pages": [
            _random_page(
                rng,
                page_id,
                [_random_feed_entry(rng) for _ in range(rng.randrange(40))],
            )
            | {
                "request_id": rng.randrange(8),
                "feed": rng.choice(["GAP", "PORT_VISIT"]),
                "page_offset": rng.randrange(3),
            }
            for page_id in range(50)
        ],
        "vessels": [_random_vessel(rng, vessel_id) for vessel_id in VESSEL_IDS],
        "vessel_events": events + rng.choices(events, k=200),
        "sst_cells": _random_grid(
            rng, 20, [271.5 + step * 1.375 for step in range(24)]
        ),
        "chl_cells": _random_grid(rng, 25, [2.0**power for power in range(-8, 5)]),
        "hull_inspections": [
            (
                inspection_id,
                rng.choice([*VESSEL_IDS, "stranger"]),
                july_timestamp(195 + inspection_id % 20),
                rng.choice([None, NAN, 0, 20, 55, 100]),
            )
            for inspection_id in range(80)
        ],
        "land_mask": [
            (row, column, rng.random() < 0.1)
            for row in range(-90, 90, 2)
            for column in range(-20, 20)
        ],
    }
    for name, rows in tables.items():
        write_input(output_dir / f"{name}.parquet", name, rows)
