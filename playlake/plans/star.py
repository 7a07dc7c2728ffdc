"""The five star schema tables, each defined by a spec and a function that builds it from typed inputs.

Dimensions hold every distinct combination of values, so an id with two spellings or two
subscription levels has two rows. The fact table joins plays to the catalog on exact title only:
a play produces one row per matching record, and unmatched plays are dropped.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.calendar import DAY_MS, time_parts
from playlake.functions.keys import content_id
from playlake.functions.text import all_non_empty
from playlake.operators.joins import distinct_join, lookup_join, tiled_join
from playlake.operators.sizing import fits_broadcast, is_estimated_broadcastable
from playlake.plans.events import PAID, PLAY_KEY, deduplicate_plays, filter_plays, plays
from playlake.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, fields
from playlake.scratch import materialize, materialize_all
from playlake.sources.layouts import clustered, range_partitioned
from playlake.sources.parquet import Table, TableSpec

# The catalog uses 0 for an unknown release year; any other year outside this range is invalid.
UNKNOWN_YEAR = 0
FIRST_YEAR, LAST_YEAR = 1900, 2100

# Cluster large months by day so that time filters can skip files using their statistics.
_BY_DAY = clustered(f"unix_millis(start_time) div {DAY_MS}")

SONGS = TableSpec(
    "songs",
    fields(song_id=STRING, title=STRING, artist_id=STRING, year=INT, duration=DOUBLE),
    partition_by=("year", "artist_id"),
    layout=range_partitioned("year", "artist_id", "song_id"),
    tiny_partitions=True,
)
SONGS_BY_YEAR = replace(
    SONGS, partition_by=("year",), layout=clustered("year"), tiny_partitions=False
)
ARTISTS = TableSpec(
    "artists",
    fields(
        artist_id=STRING,
        name=STRING,
        location=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
)
USERS = TableSpec(
    "users",
    fields(
        user_id=STRING, first_name=STRING, last_name=STRING, gender=STRING, level=STRING
    ),
)
TIME = TableSpec(
    "time",
    fields(
        start_time=TIMESTAMP,
        hour=INT,
        day=INT,
        week=INT,
        month=INT,
        year=INT,
        weekday=INT,
    ),
    partition_by=("year", "month"),
    layout=_BY_DAY,
)
SONGPLAYS = TableSpec(
    "songplays",
    fields(
        songplay_id=BIGINT,
        start_time=TIMESTAMP,
        user_id=STRING,
        level=STRING,
        song_id=STRING,
        artist_id=STRING,
        session_id=BIGINT,
        location=STRING,
        year=INT,
        month=INT,
        user_agent=STRING,
    ),
    partition_by=("year", "month"),
    layout=_BY_DAY,
    row_id="songplay_id",
)


class Star:
    """The star schema tables stored in one lake.

    Args:
        lake: The root directory or URI of the tables.
        songs_by_year: Partition songs by year only. The default is by year and artist, which
            produces many small files for a large catalog.
        match_artist: Join plays to catalog records on artist name as well as title.
        compression: The Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: str,
        songs_by_year: bool = False,
        match_artist: bool = False,
        compression: str = "gzip",
    ):
        self.spark = spark
        self.match_artist = match_artist
        specs = (
            SONGS_BY_YEAR if songs_by_year else SONGS,
            ARTISTS,
            USERS,
            TIME,
            SONGPLAYS,
        )
        tables = (
            Table(spark, lake, replace(spec, compression=compression)) for spec in specs
        )
        self.songs, self.artists, self.users, self.time, self.songplays = tables

    @property
    def tables(self) -> list[Table]:
        """The four dimension tables, followed by the fact table."""
        return [self.songs, self.artists, self.users, self.time, self.songplays]


def release_year() -> Column:
    """Return a catalog record's `year`, or null if it is unknown or out of range."""
    return F.when(F.col("year").between(FIRST_YEAR, LAST_YEAR), F.col("year"))


def build_songs(catalog: DataFrame) -> DataFrame:
    """Build the songs dimension. An empty `artist_id` partition value reads back as null."""
    return catalog.select(*SONGS.schema.names).distinct()


def build_artists(catalog: DataFrame) -> DataFrame:
    """Build the artists dimension."""
    key, *attributes = ARTISTS.schema.names
    renamed = catalog.withColumnsRenamed(
        {f"artist_{name}": name for name in attributes}
    )
    return renamed.select(key, *attributes).distinct()


def build_users(log: DataFrame) -> DataFrame:
    """Build the users dimension from play events, keeping every level and name of each user."""
    return filter_plays(log).select(*USERS.schema.names).distinct()


def build_time(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the time table, plus `extra_cols`, with one row per logged play; times can repeat."""
    return (
        filter_plays(log)
        .withColumns(time_parts("ts"))
        .select(*TIME.schema.names, *extra_cols)
    )


def distinct_times(log: DataFrame) -> DataFrame:
    """Build the time table with one row per timestamp, so fact table joins do not fan out."""
    timestamps = (
        filter_plays(log)
        .filter(F.col("ts").isNotNull())
        .select("page", "ts")
        .distinct()
    )
    return build_time(timestamps)


def match_titles(
    played: DataFrame,
    records: DataFrame,
    key_source: DataFrame | None = None,
    also_on: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Join each play to every catalog record whose `title` equals its `song`.

    Records are broadcast if they fit the broadcast threshold. Otherwise both sides are shuffled
    and skewed titles are salted, based on their counts in `key_source` (e.g. the raw play events).
    With `distinct`, `played` itself holds raw play events, which are deduplicated.
    """
    join_keys = ["song", *also_on]
    title_lookup = records.filter(F.col("title").isNotNull()).withColumnRenamed(
        "title", "song"
    )
    if fits_broadcast(title_lookup):
        return (played.distinct() if distinct else played).join(
            F.broadcast(title_lookup), join_keys
        )
    if distinct:
        return distinct_join(
            played, title_lookup, join_keys, probe=["ts", "session_id"]
        )
    return tiled_join(played, title_lookup, join_keys, key_source)


def build_songplays(
    log: DataFrame, catalog: DataFrame, match_artist: bool = False
) -> DataFrame:
    """Build the fact table without `songplay_id`, which is assigned on write."""
    extra_join_keys = ["artist"] if match_artist else []
    records = catalog.withColumnRenamed("artist_name", "artist")
    records = records.select("title", *extra_join_keys, "song_id", "artist_id")
    play_events = filter_plays(log).select(*PLAY_KEY)
    matched = match_titles(play_events, records, also_on=extra_join_keys, distinct=True)
    return matched.withColumns(time_parts("ts")).select(*SONGPLAYS.schema.names[1:])


def build_stable_songplays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join plays to the songs dimension, with ids that are stable across reruns and new data."""
    songs = build_songs(catalog).withColumnRenamed("year", "release_year")
    columns = [*PLAY_KEY, "song_id", "artist_id", "release_year", "duration"]
    matched = match_titles(plays(log), songs, filter_plays(log))
    return matched.select(content_id(columns).alias("songplay_id"), *columns)


def build_wide_songplays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a denormalized fact table with song, artist, user and time attributes.

    Joining the stored dimensions would fan out, so each is first aggregated to one row per id.
    """
    artists = (
        catalog.filter(all_non_empty("artist_id"))
        .groupBy("artist_id")
        .agg(F.min("artist_name").alias("artist_name"))
    )
    users = (
        filter_plays(log)
        .filter(all_non_empty("user_id"))
        .groupBy("user_id", "gender")
        .agg(F.bool_or(F.col("level").eqNullSafe(PAID)).alias("paid"))
        .groupBy("user_id")
        .agg(F.min("gender").alias("gender"), F.bool_or("paid").alias("ever_paid"))
    )
    records = catalog.select(
        "title", "song_id", "artist_id", F.col("year").alias("release_year")
    )
    users, records = materialize_all(
        users, lookup_join(records, artists, ["artist_id"], "left")
    )
    unique_plays = deduplicate_plays(log, "ts", "user_id", "level", "song")
    if not (is_estimated_broadcastable(users) and is_estimated_broadcastable(records)):
        # Both joins can then detect skewed keys from these few columns without rescanning the log.
        unique_plays = materialize(unique_plays)
    return (
        match_titles(
            lookup_join(unique_plays, users, ["user_id"], "left"), records, unique_plays
        )
        .withColumns(time_parts("ts"))
        .select(
            "start_time",
            "hour",
            "weekday",
            "user_id",
            "level",
            "gender",
            "ever_paid",
            "song_id",
            F.col("song").alias("title"),
            "release_year",
            "artist_id",
            "artist_name",
        )
    )


def count_songplays(
    log: DataFrame, catalog: DataFrame, by_play: Sequence[str], by_record: Sequence[str]
) -> DataFrame:
    """Count fact rows as `plays`, grouped by the given play and catalog columns.

    Avoids building the fact table by pre-aggregating both sides by title and multiplying counts.
    """
    group_keys = ["song", *by_play]
    play_counts = (
        deduplicate_plays(log, *group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("plays"))
    )
    record_counts = catalog.groupBy("title", *by_record).count()
    # A non-broadcast join reads its input twice, the first time to detect skewed titles.
    play_counts = (
        play_counts
        if is_estimated_broadcastable(record_counts)
        else materialize(play_counts)
    )
    return (
        match_titles(play_counts, record_counts, play_counts)
        .groupBy(*by_record, *by_play)
        .agg(F.sum(F.col("plays") * F.col("count")).alias("plays"))
    )
