"""Entry points that run the matching and catalog-cleaning jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.matching import catalog, coverage, plays
from playlake.sources.inputs import listen_log, song_catalog


def play_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of plays with zero, one or multiple catalog matches by title."""
    return coverage.daily_match_rates(
        listen_log(spark, data_dir), song_catalog(spark, data_dir)
    )


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate catalog titles and the number of extra fact rows each causes."""
    return coverage.find_ambiguous_titles(
        listen_log(spark, data_dir), song_catalog(spark, data_dir)
    )


def missing_catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played songs that are missing from the catalog."""
    return coverage.find_missing_songs(
        listen_log(spark, data_dir), song_catalog(spark, data_dir)
    )


def songplays_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play with the best matching song by title, artist and length."""
    return plays.match_plays_to_songs(
        listen_log(spark, data_dir), song_catalog(spark, data_dir)
    )


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog song within an edit distance of two for each misspelled title in the log."""
    return plays.suggest_title_corrections(
        listen_log(spark, data_dir), song_catalog(spark, data_dir)
    )


def artists_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicting artist records into one row per ID."""
    return catalog.resolve_artists(song_catalog(spark, data_dir))


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist IDs linked by shared names."""
    return catalog.link_artists(song_catalog(spark, data_dir))


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings listed in the catalog under two song IDs."""
    return catalog.find_duplicate_recordings(song_catalog(spark, data_dir))
