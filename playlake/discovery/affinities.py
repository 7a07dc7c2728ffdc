"""Artist affinity by session, audience or location, and listener similarity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.geo import has_valid_coordinates
from playlake.functions.text import all_non_empty
from playlake.operators.graphs import bipartite_communities
from playlake.operators.itemsets import find_frequent_itemsets
from playlake.operators.joins import lookup_join
from playlake.operators.nearest import nearest_neighbours
from playlake.operators.similarity import similar_sets
from playlake.plans.events import SESSION_KEY, deduplicate_plays, filter_plays
from playlake.scratch import materialize


def find_artist_pairs(log: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Find artist pairs that share at least `min_sessions` sessions, with Jaccard and lift."""
    first = F.col("members")[0]
    second = F.col("members")[1]
    pair_count = F.col("baskets")
    return _mine_session_itemsets(log, min_sessions, [2]).select(
        first["item"].alias("artist_a"),
        second["item"].alias("artist_b"),
        pair_count.alias("sessions"),
        (pair_count / (first.baskets + second.baskets - pair_count)).alias("jaccard"),
        (pair_count / first.baskets * F.col("all_baskets") / second.baskets).alias(
            "lift"
        ),
    )


def find_artist_sets(
    log: DataFrame, min_sessions: int = 25, sizes: Sequence[int] = (3, 4)
) -> DataFrame:
    """Find artist itemsets in at least `min_sessions` sessions. Smaller sets are null-padded."""
    artist_cols = (
        F.get("members.item", i).alias(f"artist_{i + 1}") for i in range(max(sizes))
    )
    return _mine_session_itemsets(log, min_sessions, sizes).select(
        *artist_cols,
        F.col("baskets").alias("sessions"),
        (F.col("baskets") / F.col("all_baskets")).alias("support"),
    )


def _mine_session_itemsets(
    log: DataFrame, min_sessions: int, sizes: Sequence[int]
) -> DataFrame:
    plays = _filter_attributed_plays(log).filter(F.col("session_id").isNotNull())
    return find_frequent_itemsets(plays, SESSION_KEY, "artist", min_sessions, sizes)


def detect_artist_communities(log: DataFrame) -> DataFrame:
    """Cluster artists by shared listeners, naming each community for its top artist by listeners.

    Listener-artist edge weights are logarithmic in the play count, so repeat listening outweighs
    a one-off play but no single listener dominates.
    """
    grouped_plays = deduplicate_plays(
        _filter_attributed_plays(log), "user_id", "artist"
    ).groupBy("user_id", "artist")
    weight = F.floor(F.log2(F.count("*") + 0.5)) + 1
    edges = materialize(grouped_plays.agg(weight).toDF("member", "item", "weight"))
    listener_counts = edges.groupBy("item").agg(F.count("*").alias("listeners"))
    labels = bipartite_communities(edges)
    artists = labels.join(listener_counts, "item")
    communities = artists.groupBy("label").agg(
        F.min(F.struct(-F.col("listeners"), "item"))["item"].alias("community"),
        F.count("*").alias("community_size"),
    )
    return lookup_join(artists, communities, ["label"], key_source=labels).select(
        F.col("item").alias("artist"), "community", "community_size", "listeners"
    )


def find_nearby_artists(
    catalog: DataFrame, k: int = 5, max_distance_m: int = 100_000
) -> DataFrame:
    """Rank each artist's `k` nearest neighbours, using the southernmost location per artist."""
    location = F.struct(
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    locations = materialize(
        catalog.filter(
            all_non_empty("artist_id")
            & has_valid_coordinates("artist_latitude", "artist_longitude")
        )
        .groupBy(F.col("artist_id").alias("id"))
        .agg(F.min(location).alias("place"))
    )
    return nearest_neighbours(locations, k, max_distance_m).withColumnRenamed(
        "id", "artist_id"
    )


def find_similar_listeners(
    log: DataFrame, min_jaccard: float = 0.6, min_artists: int = 5
) -> DataFrame:
    """Find user pairs with similar artist sets, with rare false negatives but no false positives."""
    pairs = similar_sets(
        _filter_attributed_plays(log), "user_id", "artist", min_jaccard, min_artists
    )
    return pairs.toDF("user_a", "user_b", "shared_artists", "jaccard")


def _filter_attributed_plays(log: DataFrame) -> DataFrame:
    return filter_plays(log).filter(all_non_empty("user_id", "artist"))
