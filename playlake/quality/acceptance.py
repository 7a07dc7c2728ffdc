"""Acceptance checks for a load: the analysts' SQL queries must return the expected results."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.plans.star import Star
from playlake.scratch import materialize
from playlake.sources.filesystem import list_child_names, join_path

# Expected results share no code with the load, so they cannot reproduce and mask its bugs.
# The Unix epoch began on a Thursday, which is weekday 5.
_PLAYED_SQL = """
    SELECT *, pmod(floor(ts / 3600000), 24) AS hour,
           pmod(floor(ts / 86400000) + 4, 7) + 1 AS weekday
    FROM {log} WHERE page = 'NextSong'"""
# Columns used only for deduplication are hashed to 128 bits. xxhash64 skips nulls, so flag them.
_FACT_COUNTS_SQL = """
    WITH logged AS (
        SELECT song, level, weekday, struct(
            ts, user_id, artist, session_id, location, user_agent,
            isnull(ts), isnull(user_id), isnull(artist), isnull(session_id), isnull(location),
            isnull(user_agent)) AS others
        FROM {played}
    ), plays AS (
        SELECT DISTINCT song, level, weekday, xxhash64(0, others), xxhash64(1, others) FROM logged
    )
    SELECT song_id, artist_id, level, weekday, sum(starts * records) AS plays
    FROM (SELECT song, level, weekday, count(*) AS starts FROM plays GROUP BY ALL)
    JOIN (SELECT title, song_id, artist_id, count(*) AS records FROM {catalog} GROUP BY ALL)
    ON title = song
    GROUP BY ALL"""


@dataclass(frozen=True)
class Expectation:
    """A star schema query and its expected rows. Tables are referenced as in `FROM {songplays}`."""

    name: str
    sql: str
    expected: DataFrame


def compare_results(star: Star, expectations: Sequence[Expectation]) -> DataFrame:
    """Run each query on the stored tables and count the rows that are missing or unexpected.

    Columns are matched by name and compared exactly. Row order is ignored, but duplicates count.
    """
    tables = {table.spec.name: table.read_all() for table in star.tables}
    results = (
        _compare(check.name, star.spark.sql(check.sql, **tables), check.expected)
        for check in expectations
    )
    return reduce(DataFrame.union, results)


def read_expectations(spark: SparkSession, folder: str) -> list[Expectation]:
    """Read analyst-defined checks: each `<name>.sql` with its expected rows in `<name>.parquet`."""
    sql_files = sorted(
        name for name in list_child_names(spark, folder) if name.endswith(".sql")
    )
    if not sql_files:
        raise ValueError(f"{folder} holds no .sql file")
    return [
        Expectation(
            name,
            spark.read.text(join_path(folder, f"{name}.sql"), wholetext=True)
            .first()
            .value,
            spark.read.parquet(join_path(folder, f"{name}.parquet")),
        )
        for name in (file.removesuffix(".sql") for file in sql_files)
    ]


def standard_expectations(log: DataFrame, catalog: DataFrame) -> list[Expectation]:
    """Build the standard table and join checks, computing expected rows from the source data."""
    play_events = log.sparkSession.sql(_PLAYED_SQL, log=log)
    play_counts = log.sparkSession.sql(
        _FACT_COUNTS_SQL, played=play_events, catalog=catalog
    )
    play_counts = materialize(play_counts)
    total_plays = F.sum("plays").alias("plays")
    user_key = F.struct("user_id", "first_name", "last_name")
    song_key = F.struct("song_id", "title", "artist_id", "duration")
    return [
        Expectation(
            "songs_per_year",
            "SELECT year, count(*) AS songs FROM {songs} GROUP BY year",
            catalog.groupBy("year").agg(F.count_distinct(song_key).alias("songs")),
        ),
        Expectation(
            "artists_per_location",
            "SELECT location, count(DISTINCT artist_id) AS artists FROM {artists} GROUP BY 1",
            catalog.groupBy(F.col("artist_location").alias("location")).agg(
                F.count_distinct("artist_id").alias("artists")
            ),
        ),
        Expectation(
            "users_per_level_and_gender",
            "SELECT level, gender, count(*) AS users FROM {users} GROUP BY level, gender",
            play_events.groupBy("level", "gender").agg(
                F.count_distinct(user_key).alias("users")
            ),
        ),
        Expectation(
            "starts_per_weekday_and_hour",
            "SELECT weekday, hour, count(*) AS count FROM {time} GROUP BY weekday, hour",
            play_events.groupBy("weekday", "hour").count(),
        ),
        Expectation(
            "plays_per_song_and_level",
            "SELECT song_id, level, count(*) AS plays FROM {songplays} GROUP BY song_id, level",
            play_counts.groupBy("song_id", "level").agg(total_plays),
        ),
        Expectation(
            "plays_per_weekday",
            """SELECT weekday, sum(plays) AS plays
               FROM (SELECT start_time, count(*) AS plays FROM {songplays} GROUP BY start_time)
               JOIN (SELECT DISTINCT start_time, weekday FROM {time}) USING (start_time)
               GROUP BY weekday""",
            play_counts.dropna(subset="weekday").groupBy("weekday").agg(total_plays),
        ),
        Expectation(
            "plays_per_artist",
            """SELECT artist_id, plays
               FROM (SELECT artist_id, count(*) AS plays FROM {songplays} GROUP BY artist_id)
               JOIN (SELECT DISTINCT artist_id FROM {artists}) USING (artist_id)""",
            play_counts.dropna(subset="artist_id")
            .groupBy("artist_id")
            .agg(total_plays),
        ),
    ]


def _compare(name: str, actual: DataFrame, expected: DataFrame) -> DataFrame:
    if sorted(actual.columns) != sorted(expected.columns):
        raise ValueError(
            f"{name} returns {actual.columns}, but {expected.columns} are expected"
        )
    combined = actual.withColumn("_is_actual", F.lit(True)).unionByName(
        expected.withColumn("_is_actual", F.lit(False))
    )
    row_counts = combined.groupBy(*actual.columns).agg(
        F.count_if("_is_actual").alias("_actual"),
        F.count_if(~F.col("_is_actual")).alias("_expected"),
    )
    count_diff = F.col("_actual") - F.col("_expected")
    return row_counts.agg(
        F.lit(name).alias("check_name"),
        F.zeroifnull(F.sum("_expected")).alias("expected_rows"),
        F.zeroifnull(F.sum("_actual")).alias("actual_rows"),
        F.zeroifnull(F.sum(F.when(count_diff < 0, -count_diff))).alias("missing_rows"),
        F.zeroifnull(F.sum(F.when(count_diff > 0, count_diff))).alias(
            "unexpected_rows"
        ),
        (F.count_if(count_diff != 0) == 0).alias("passed"),
    )
