"""Builders for small test inputs. All users, songs and malformed lines are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake import schemas
from playlake.functions.calendar import DAY_MS, HOUR_MS, MINUTE_MS

INPUT_SCHEMAS = {
    "listen_log": schemas.LISTEN_LOG,
    "song_catalog": schemas.CATALOG_RECORD,
    "catalog_updates": schemas.CATALOG_UPDATES,
    "log_lines": schemas.LOG_LINES,
    "song_files": schemas.SONG_FILES,
}


def to_epoch_ms(timestamp: str) -> int:
    """Convert an ISO timestamp in UTC to epoch milliseconds."""
    return (datetime.fromisoformat(timestamp) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


def epoch_ms_to_date(epoch_ms: int) -> date:
    return date(1970, 1, 1) + timedelta(days=epoch_ms // DAY_MS)


NOON_MS = to_epoch_ms("2018-11-15 12:00")


def make_event(**overrides) -> dict:
    """Build a log row, defaulting to a play by user 1 whose file date is its event date."""
    row = {
        **dict.fromkeys(schemas.LOG_EVENT.names),
        "page": "NextSong",
        "user_id": "1",
        "session_id": 1,
        "level": "free",
        "ts": NOON_MS,
        "song": "Intro",
        "artist": "Ann",
        "length": 100.0,
        **overrides,
    }
    return {
        "file_date": epoch_ms_to_date(NOON_MS if row["ts"] is None else row["ts"]),
        **row,
    }


def record(
    song_id: str | None = "S1", title: str | None = "Intro", **overrides
) -> dict:
    """Build a catalog record."""
    defaults = {
        "artist_id": "A1",
        "artist_name": "Ann",
        "year": 2000,
        "duration": 100.0,
    }
    null_fields = dict.fromkeys(schemas.CATALOG_RECORD.names)
    return {**null_fields, **defaults, "song_id": song_id, "title": title, **overrides}


def make_delivery(file_path: str, day: int, **overrides) -> dict:
    """Build a catalog update delivered on the given day of January 2019."""
    delivered_at = datetime(2019, 1, day, tzinfo=timezone.utc)
    return {**record(**overrides), "file_path": file_path, "delivered_at": delivered_at}


def json_line(row: dict) -> str:
    """Serialize a log row in the app's raw JSON format."""
    return json.dumps(
        {key: row[schemas.column_name(key)] for key in schemas.LOG_RECORD.names}
    )


def make_dataframe(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Build a DataFrame from dicts or tuples, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_log(spark: SparkSession, rows) -> DataFrame:
    return make_dataframe(spark, rows, schemas.LISTEN_LOG)


def make_catalog(spark: SparkSession, rows) -> DataFrame:
    return make_dataframe(spark, rows, schemas.CATALOG_RECORD)


def make_updates(spark: SparkSession, rows) -> DataFrame:
    return make_dataframe(spark, rows, schemas.CATALOG_UPDATES)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write text files from a mapping of relative paths to lines."""
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text("\n".join(lines), encoding="utf-8")
    return str(folder)


# Low-cardinality values make ties, duplicate keys and near matches common.
_TITLES = [
    "Intro",
    "intro",
    " Intro",
    "Intro  Two",
    "Intro Two",
    "Café",
    "Café",
    "a",
    "ab",
]
_TITLES += ["～ wave", "\U0001f3b5 wave", 'Say "hi"/bye', "", None]
_UNMATCHED_TITLES = [
    "Intor",
    "Cafè",
    "b",
    "Late Arrival",
    "\U0001f3b6 wav",
    "Nothing Like It",
]
_ARTISTS = ["Ann", "ANN", "Ann ", "Bob", "Cy  Young", "cy young", "Dé", "～", "", None]
_PAGES = ["NextSong"] * 14 + ["Upgrade", "Submit Upgrade"] * 2
_PAGES += ["Submit Downgrade", "Home", "nextsong", "NextSong ", None]
_USER_AGENTS = ['"X (iPhone; Macintosh)"', "Linux; Android", "windows", "", None]
_BASE_TIMESTAMPS = [
    "2018-10-31 23:30",
    "2018-11-04 06:00",
    "2018-11-30 23:00",
    "2018-12-24 00:00",
]
_BASE_TIMESTAMPS += ["2018-12-31 23:30", "2019-01-20 23:00"]
_OFFSETS_MS = [
    0,
    1,
    -1,
    50_000,
    30 * MINUTE_MS,
    HOUR_MS,
    HOUR_MS + 1,
    6 * HOUR_MS,
    7 * DAY_MS,
]
_EDGE_CASE_COORDINATES = [
    (0.0, 179.9),
    (0.0, -179.9),
    (0.0, 180.0),
    (0.0, -180.0),
    (90.0, 0.0),
    (89.9, 120.0),
]
_EDGE_CASE_COORDINATES += [
    (0.5, 179.5),
    (0.5, 179.500001),
    (91.0, 0.0),
    (10.0, None),
    (None, None),
]


def generate_edge_case_inputs(seed: int) -> dict[str, list[dict]]:
    """Generate all five tables with nulls, empty strings, duplicates, ties and boundary times."""
    rng = random.Random(seed)
    log = _add_duplicates(rng, [_generate_edge_case_event(rng) for _ in range(2_500)])
    catalog = [_generate_edge_case_record(rng, _TITLES) for _ in range(70)]
    catalog += rng.sample(catalog, 8)
    all_titles = _TITLES + _UNMATCHED_TITLES
    updates = [
        make_delivery(
            f"updates/{i}.json",
            rng.choice([1, 15, 16]),
            **_generate_edge_case_record(rng, all_titles),
        )
        for i in range(60)
    ]
    log_paths = [
        "log_data/2018/11/a.json",
        "log_data/2018/12/b.json",
        "log_data/2019/01/c.json",
    ]
    log_paths += [
        "log_data/d.json",
        "log_data/2018/11/e.json.tmp",
        "log_data/2018/f.json",
    ]
    log_lines = [
        {
            "file_path": rng.choice(log_paths),
            "line_no": line_no,
            "body": _maybe_corrupt_text(rng, json_line(row)),
        }
        for line_no, row in enumerate(log[:400], start=1)
    ]
    song_dirs = ["song_data/A/B/C"] * 8 + ["song_data/A/B", "song_data/A/B/C/old"]
    song_files = [
        {
            "file_path": f"{rng.choice(song_dirs)}/{i}.json",
            "body": _maybe_corrupt_text(rng, json.dumps(row)),
        }
        for i, row in enumerate(catalog)
    ]
    return dict(zip(INPUT_SCHEMAS, (log, catalog, updates, log_lines, song_files)))


def _generate_edge_case_event(rng: random.Random) -> dict:
    user_id = rng.choice(
        ["1"] * 8 + ["", None, *map(str, range(2, 10)), str(rng.randint(10, 60))]
    )
    session_index = rng.randrange(len(_BASE_TIMESTAMPS))
    ts = (
        to_epoch_ms(_BASE_TIMESTAMPS[session_index])
        + rng.choice(_OFFSETS_MS)
        + rng.choice([0, 0, rng.choice(_OFFSETS_MS)])
    )
    return make_event(
        user_id=user_id,
        ts=None if rng.random() < 0.03 else ts,
        file_date=epoch_ms_to_date(ts)
        + timedelta(rng.choice([0, 0, 0, 0, 1, 3, 3, 4, 30, -1])),
        session_id=rng.choice(
            [session_index] * 12 + [session_index + 10, session_index + 20, None]
        ),
        item_in_session=rng.choice([*range(6), 99_999, 100_000, 2**40, -1, None]),
        page=rng.choice(_PAGES),
        level=rng.choice(["free", "free", "free", "paid", "paid", "trial", "", None]),
        song=rng.choice(_TITLES + _UNMATCHED_TITLES),
        artist=rng.choice(_ARTISTS),
        length=rng.choice(
            [100.0, 101.0, 102.5, 0.5, 1800.9, 86_400.0, 86_401.0, 0.0, -1.0, None]
        ),
        first_name=rng.choice(["Kim", None]),
        last_name=rng.choice(["Lee", "Ng", ""]),
        gender=rng.choice(["F", "M", None]),
        location=rng.choice(["North, XX", "South, XX", "", None]),
        user_agent=rng.choice(_USER_AGENTS),
        status=rng.choice([200, 399, 400, None]),
        registration=rng.choice(
            [
                to_epoch_ms("2018-10-29") - 0.5,
                float(to_epoch_ms("2018-12-24")),
                None,
                None,
            ]
        ),
    )


def _add_duplicates(rng: random.Random, log: list[dict]) -> list[dict]:
    variations = [{}, {}, {"length": 250.0}, {"item_in_session": 7}, {"artist": "Bob"}]
    duplicates = [
        {
            **row,
            "file_date": row["file_date"] + timedelta(rng.choice([0, 2, 40])),
            **overrides,
        }
        for row, overrides in zip(rng.sample(log, 400), rng.choices(variations, k=400))
    ]
    return log + duplicates


def _generate_edge_case_record(rng: random.Random, titles: list[str | None]) -> dict:
    latitude, longitude = rng.choice(_EDGE_CASE_COORDINATES)
    return record(
        song_id=rng.choice([*(f"S{i}" for i in range(40)), "", None, None]),
        title=rng.choice(titles),
        artist_id=rng.choice([*["A1"] * 8, *"BCDEFGHIJKL", "007", "a/b=c", "", None]),
        artist_name=rng.choice(_ARTISTS),
        artist_location=rng.choice(["Here", "There", "", None]),
        artist_latitude=latitude,
        artist_longitude=longitude,
        duration=rng.choice([100.0, 102.0, 102.001, 103.0, 1e300, 0.0, None]),
        year=rng.choice([0, 1899, 1900, 1994, 1994, 2100, 20011, -5, None]),
        num_songs=rng.choice([1, 1, None]),
    )


def _maybe_corrupt_text(rng: random.Random, text: str) -> str:
    corrupted_variants = [
        text[: len(text) // 2],
        text + " trailing",
        f"[{text}]",
        text.replace('"userId": "1"', '"userId": 1').replace(
            '"year": 1994', '"year": "1994"'
        ),
        text.replace('"status": 200', '"status": "200"').replace(
            '"year": 0', '"year": 3000000000'
        ),
        text[:-1]
        + ', "extra": {"page": "NextSong"}, "Mixed": '
        + rng.choice(["1", "1.5"])
        + "}",
        "",
        "  ",
        "\t",
        "null",
        "{}",
    ]
    return rng.choice(corrupted_variants) if rng.random() < 0.3 else text
