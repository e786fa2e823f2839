"""Test data builders. All names, songs and corrupted lines are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playlake.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from playlake.sources.schemas import LOG_FIELDS, SONG_FIELDS

_ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "double": "float64",
    "date": "date32",
}
_USER_ATTRIBUTES = ("first_name", "last_name", "gender", "level")
_TABLE_SCHEMAS = {
    "song_records": SONG_FIELDS,
    "log_events": {"log_date": "date", **LOG_FIELDS},
    "song_files": {"path": "string", "body": "string"},
    "log_lines": {"path": "string", "line_no": "bigint", "line": "string"},
    "warehouse_users": {
        "user_id": "bigint",
        **dict.fromkeys(_USER_ATTRIBUTES, "string"),
    },
}


def ms(timestamp: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def song(**fields: object) -> dict:
    """Build a song record, overriding the defaults with `fields`."""
    defaults = {
        "song_id": "S1",
        "title": "Hello",
        "artist_id": "A1",
        "artist_name": "The Band",
    }
    return {**defaults, "year": 1999, "duration": 200.0, "num_songs": 1, **fields}


def make_event(**fields: object) -> dict:
    """Build a log event for a play of the default song, with overrides from `fields`."""
    play_fields = {
        "page": "NextSong",
        "song": "Hello",
        "artist": "The Band",
        "length": 200.0,
    }
    user_fields = {
        "userid": "1",
        "sessionid": 1,
        "level": "free",
        "firstname": "Kim",
        "location": "Here",
    }
    time_fields = {"log_date": date(2020, 11, 12), "ts": ms("2020-11-12 02:36:57")}
    return {**time_fields, **play_fields, **user_fields, **fields}


def log_line(fields: Mapping[str, object]) -> str:
    """Serialize an event as a JSON line in the app's log format."""
    return json.dumps(
        {name: fields[name.lower()] for name in LOG_FIELDS if name.lower() in fields}
    )


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    types = {
        column.lower(): _ARROW_TYPES[dtype]
        for column, dtype in _TABLE_SCHEMAS[table_name].items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema(types))


def make_songs_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table("song_records", rows))


def make_events_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table("log_events", rows))


def write_inputs(data_dir: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write each input table as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in _TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_files(root: Path, text_by_path: Mapping[str, str]) -> str:
    for path, text in text_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text, "utf-8")
    return str(root)


def get_parquet_mtimes(root: str) -> dict[str, int]:
    """Map each Parquet file under `root`, including hidden files, to its modification time."""
    files = Path(root).rglob("*.parquet")
    return {str(file.relative_to(root)): file.stat().st_mtime_ns for file in files}


TITLES = [
    "",
    " ",
    "a",
    "ab",
    "Hit",
    "hit",
    " Hit  x",
    "café",
    "café",
    "\U0001f3b5",
    "～",
]
TITLES += ['Say "it"\t', "long " * 80, *(f"Track {n}" for n in range(24))]
ARTISTS = ["", "The Band", "the  band ", "Écho", "écho", "Solo"]
ARTIST_IDS = ["", "007", "7", "a/b=c", "a%41", " ", *(f"A{n}" for n in range(9))]
USER_IDS = [
    "1",
    " 1 ",
    "001",
    "+2",
    "2",
    "-3",
    "4",
    "5",
    "8",
    "",
    "x",
    "4.0",
    "2147483648",
]
PAGES = ["Like", "Dislike", "Advert", "Upgrade", "ConfirmUpgrade", "Home"]
PAGES += ["", "nextsong", "NextSong "]
# Boundary cases: the Unix epoch, an ISO week in a different year, a DST gap and month ends.
BASE_TIMESTAMPS = [
    "1970-01-01",
    "2019-12-30",
    "2020-03-08 02:30",
    "2020-10-01",
    "2020-11-01",
    "2020-12-01",
]
OFFSETS_MS = [0, 1, 500, 1500, 29_999, 30_000, 30 * MINUTE_MS, 30 * MINUTE_MS + 1]
OFFSETS_MS += [HOUR_MS, HOUR_MS + 1, DAY_MS, 2 * DAY_MS, 6 * DAY_MS, 7 * DAY_MS]
MALFORMED_TEXTS = [
    "",
    " \t",
    "not json",
    '{"song_id": "cut',
    "[1]",
    '[{"page": "NextSong"}]',
    "null",
]
MALFORMED_TEXTS += ['{"page": "Home"} and more', "{}{}", "{'page': 'Home'}", "{}"]


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def generate_edge_case_songs(rng: random.Random, count: int) -> list[dict]:
    """Generate low-cardinality song records with frequent duplicates, conflicts and ties."""
    coordinates = [
        (0.0, 179.9),
        (0.0, -179.9),
        (0.1, 180.0),
        (90.0, 10.0),
        (89.9, -170.0),
    ]
    coordinates += [(89.9, 10.0), (999.0, 1.0), (None, None), (None, None), (1.0, None)]
    rows = []
    for _ in range(count):
        latitude, longitude = rng.choice(coordinates)
        row = song(
            song_id=f"S{rng.randrange(30)}",
            title=rng.choice(TITLES[::2] + TITLES[1:12:4]),
            artist_id=rng.choice(ARTIST_IDS),
            artist_name=rng.choice(ARTISTS),
            artist_location=rng.choice(["", "North", "South"]),
            artist_latitude=latitude,
            artist_longitude=longitude,
            year=rng.choice([0, 1989, 1990]),
            duration=rng.choice([0.0, 199.0, 201.0, 230.5]),
            num_songs=rng.choice([1, 1, 2]),
        )
        rows += [_inject_nulls(rng, row)] * rng.choice([1, 1, 1, 2])
    return rows


def generate_edge_case_events(rng: random.Random, count: int) -> list[dict]:
    """Generate events clustered around second, hour, day, month and year boundaries."""
    rows = []
    for i in range(count):
        page = "NextSong" if rng.random() < 0.6 else rng.choice(PAGES)
        row = make_event(
            ts=ms(rng.choice(BASE_TIMESTAMPS))
            + rng.choice([-1, 1]) * rng.choice(OFFSETS_MS),
            userid=rng.choice(USER_IDS),
            sessionid=rng.choice([1, 1, 1, 2, 3, 4, 5]),
            iteminsession=rng.randrange(2),
            page="ConfirmCancel" if i % 400 == 7 else page,
            song="Hit" if rng.random() < 0.3 else rng.choice(TITLES),
            artist=rng.choice(ARTISTS),
            length=rng.choice([-1.0, 0.0, 0.5, 30.0, 200.0, 230.5, 90_000.0]),
            level=rng.choice(["free", "paid"]),
            lastname=rng.choice(["Ash", "Zed"]),
            gender=rng.choice("FM"),
            location=rng.choice(
                ["", "Here", "There", "There", "Yonder", "Yonder", "Yonder"]
            ),
            useragent=rng.choice(
                ['"App (Linux; x)"', "App (1) (Mac)", "App", "(Phone"]
            ),
        )
        if row["sessionid"] > 2:
            row["location"] = f"Town {row['sessionid'] // 2}"
        row = _inject_nulls(rng, row)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            log_date = date(2020, rng.choice([3, 10, 11]), rng.choice([1, 30]))
            rows.append({**row, "log_date": log_date})
    return rows


def write_edge_case_inputs(data_dir: Path, seed: int = 0) -> str:
    """Write input tables in which nearly every row is an edge case, and return the directory."""
    rng = random.Random(seed)
    song_overrides = [
        {"duration": "200"},
        {"artist_latitude": "north"},
        {"year": "?"},
        {"tags": [1]},
    ]
    bodies = [
        json.dumps(row | rng.choice(song_overrides + [{}] * 9))
        for row in generate_edge_case_songs(rng, 50)
    ]
    song_paths = ["song_data/A/B/C/{}.json"] * 12
    song_paths += ["song_data/A/B/{}.json", "song_data/A/B/C/{}.JSON"]

    event_overrides = [
        {"ts": "1600000000000"},
        {"ts": 1.5},
        {"userid": 2},
        {"length": 7},
    ]
    lines = [
        log_line(row | rng.choice(event_overrides + [{}] * 9))
        for row in generate_edge_case_events(rng, 300)
    ]
    log_paths = ["log_data/2020/12/2020-12-01-events.json"] * 4
    log_paths += ["log_data/2020-12-02-events-2.json"] * 2 + [
        "log_data/2020/stray.json"
    ]

    return write_inputs(
        data_dir,
        song_records=generate_edge_case_songs(rng, 70),
        log_events=generate_edge_case_events(rng, 1100),
        song_files=[
            {"path": rng.choice(song_paths).format(i), "body": body}
            for i, body in enumerate(bodies + MALFORMED_TEXTS * 2)
        ],
        log_lines=[
            {"path": rng.choice(log_paths), "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines + MALFORMED_TEXTS * 2, start=1)
        ],
        warehouse_users=[
            {"user_id": user_id, "first_name": "Kim"} for user_id in (1, 2, 99, 2**40)
        ],
    )
