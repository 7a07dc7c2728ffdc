"""Discovery queries that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.discovery import affinities, song_flow
from playlake.sources.inputs import listen_log, song_catalog


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five titles that most often follow each title, for autoplay."""
    return song_flow.rank_next_songs(listen_log(spark, data_dir))


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score titles by PageRank centrality in the song transition graph."""
    return song_flow.compute_song_pagerank(listen_log(spark, data_dir))


def artist_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of artists that share at least five sessions, for related-artist lists."""
    return affinities.find_artist_pairs(listen_log(spark, data_dir))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sets of three or four artists that share at least 25 sessions, as playlist seeds."""
    return affinities.find_artist_sets(listen_log(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into communities by shared listeners, since the catalog has no genres."""
    return affinities.detect_artist_communities(listen_log(spark, data_dir))


def nearby_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each artist's five nearest neighbours within 100 km."""
    return affinities.find_nearby_artists(song_catalog(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of users who listen to nearly the same artists."""
    return affinities.find_similar_listeners(listen_log(spark, data_dir))
