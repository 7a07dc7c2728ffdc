"""Song-to-song transitions within sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.calendar import HOUR_MS
from playlake.functions.text import all_non_empty
from playlake.operators.graphs import pagerank
from playlake.operators.ranking import top_shares
from playlake.operators.sequences import with_previous
from playlake.plans.events import SESSION_KEY, filter_plays, filter_session_events
from playlake.scratch import materialize


def count_transitions(log: DataFrame) -> DataFrame:
    """Count transitions from `from_song` to `to_song`. `from_song` is null at session start."""
    plays = filter_session_events(filter_plays(log)).filter(all_non_empty("song"))
    plays = plays.select(*SESSION_KEY, "ts", "song").distinct()
    return materialize(
        with_previous(plays, SESSION_KEY, ["ts", "song"], HOUR_MS)
        .groupBy(
            F.col("previous.song").alias("from_song"), F.col("song").alias("to_song")
        )
        .agg(F.count("*").alias("transitions"))
    )


def rank_next_songs(log: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the `top_n` titles that most often follow each title, with transition probabilities."""
    transitions = count_transitions(log).filter(F.col("from_song").isNotNull())
    top_transitions = top_shares(
        transitions, "from_song", "to_song", "transitions", top_n
    )
    return top_transitions.withColumnRenamed("share", "probability")


def compute_song_pagerank(
    log: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every played title, using transition counts as edge weights."""
    edges = count_transitions(log).toDF("source", "target", "weight")
    nodes = edges.select(F.col("target").alias("node")).distinct()
    scores = pagerank(
        nodes, edges.filter(F.col("source").isNotNull()), iterations, damping
    )
    return scores.withColumnRenamed("node", "song")
