"""Play-to-song matching by normalized names, nearest duration and fuzzy title comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.text import all_non_empty, normalize_text
from playlake.operators.edit_distance import edit_distance_join
from playlake.operators.joins import lookup_join
from playlake.operators.sequences import (
    with_running_aggregates,
    running_max,
    reverse_running_min,
)
from playlake.plans.events import deduplicate_plays, filter_plays
from playlake.scratch import materialize, materialize_all

_NAME_KEY = ("title_key", "artist_key")
_SECONDS_PER_CHUNK = 1


def match_plays_to_songs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each play to at most one song by title and artist, choosing the nearest duration.

    Names are normalized for case and whitespace. On a tie, or with no length or duration to compare,
    the smallest song ID is chosen. `candidates` is the number of songs matching the title and artist.
    """
    # Use a struct as the join key so tracks with a null length still match.
    track = F.struct("song", "artist", "length").alias("track")
    logged_tracks = filter_plays(log).select(track)
    track_matches = materialize(
        _match_tracks_to_songs(logged_tracks.distinct(), catalog)
    )
    event_cols = ["ts", "user_id", "session_id"]
    plays = deduplicate_plays(
        log, *event_cols, "song", "artist", length=F.max("length")
    )
    plays = plays.select(*event_cols, track)
    return lookup_join(plays, track_matches, ["track"], "left", logged_tracks).select(
        *event_cols,
        "track.song",
        "track.artist",
        "song_id",
        F.zeroifnull("candidates").alias("candidates"),
    )


def _match_tracks_to_songs(tracks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each distinct track with a nearest as-of join on duration, avoiding pairwise checks."""
    tracks = _with_name_key(tracks, "track.song", "track.artist")
    songs = _with_name_key(
        catalog.filter(F.col("song_id").isNotNull()), "title", "artist_name"
    )
    songs = songs.select(*_NAME_KEY, "song_id", "duration").distinct()
    tracks, songs = materialize_all(tracks, songs)
    candidate_stats = songs.groupBy(*_NAME_KEY).agg(
        F.count_distinct("song_id").alias("candidates"),
        F.min("song_id").alias("least_id"),
    )

    song_durations = songs.groupBy(*_NAME_KEY, F.col("duration").alias("seconds")).agg(
        F.min("song_id").alias("song_id")
    )
    track_lengths = tracks.withColumn("seconds", F.col("track.length"))
    tracks_and_songs = track_lengths.unionByName(
        song_durations, allowMissingColumns=True
    )
    song = F.when(F.col("song_id").isNotNull(), F.struct("seconds", "song_id"))
    with_neighbors = with_running_aggregates(
        tracks_and_songs.filter(F.col("seconds").isNotNull()),
        _NAME_KEY,
        "seconds",
        _SECONDS_PER_CHUNK,
        shorter=running_max(song),
        longer=reverse_running_min(song),
    )
    nearest = F.least(
        _distance_sort_key(F.col("shorter")), _distance_sort_key(F.col("longer"))
    )
    tracks_with_length = with_neighbors.filter(F.col("track").isNotNull()).select(
        *tracks.columns, nearest.song_id.alias("nearest_id")
    )
    tracks_without_length = tracks.filter(F.col("track.length").isNull())
    all_tracks = tracks_with_length.unionByName(
        tracks_without_length, allowMissingColumns=True
    )
    return lookup_join(
        all_tracks, candidate_stats, _NAME_KEY, key_source=tracks
    ).select(
        "track", F.coalesce("nearest_id", "least_id").alias("song_id"), "candidates"
    )


def _with_name_key(df: DataFrame, title_col: str, artist_col: str) -> DataFrame:
    non_null_df = df.filter(
        F.col(title_col).isNotNull() & F.col(artist_col).isNotNull()
    )
    return non_null_df.withColumns(
        {
            "title_key": normalize_text(title_col),
            "artist_key": normalize_text(artist_col),
        }
    )


def _distance_sort_key(song: Column) -> Column:
    distance = F.abs(song.seconds - F.col("seconds")).alias("distance")
    return F.when(song.isNotNull(), F.struct(distance, song.song_id.alias("song_id")))


def suggest_title_corrections(
    log: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each played title not in the catalog, suggest the artist's closest by edit distance."""
    played_titles = (
        filter_plays(log)
        .filter(all_non_empty("artist", "song"))
        .select("artist", "song")
        .distinct()
    )
    catalog_titles = catalog.select(F.col("title").alias("song")).distinct()
    unmatched_titles = lookup_join(
        played_titles, catalog_titles, ["song"], "anti"
    ).withColumns({"artist_key": F.lower("artist"), "spelling": F.lower("song")})
    songs = catalog.dropna(subset=["song_id", "title", "artist_name"]).select(
        F.lower("artist_name").alias("artist_key"),
        F.lower("title").alias("title_key"),
        F.struct("song_id", "title").alias("record"),
    )
    songs = songs.groupBy(*_NAME_KEY).agg(F.min("record").alias("record"))
    unmatched_titles, songs = materialize_all(unmatched_titles, songs)
    fuzzy_matches = edit_distance_join(
        unmatched_titles, songs, ["artist_key"], "spelling", "title_key", max_edits
    )
    return (
        fuzzy_matches.groupBy("artist", "song")
        .agg(F.min(F.struct("distance", "record")).alias("best"))
        .select("artist", "song", "best.record.*", "best.distance")
    )
