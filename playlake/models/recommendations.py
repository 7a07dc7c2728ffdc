"""Recommend unplayed titles based on each listener's artist affinity.

Titles are ranked by listener count in candidate lists: one per artist, plus a global list of all
titles. A title's score is the user's play count for a list times the title's share of that list's
audience. The global list has a fixed weight and is the fallback for users with little history.

Scores decrease down each list, so only its first few unplayed titles can reach a user's top N.
Scoring only those gives the exact top N without a cross join of users and titles.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.calendar import epoch_ms
from playlake.functions.text import all_non_empty, null_if_empty
from playlake.operators.joins import lookup_join
from playlake.operators.ranking import number_rows, top_per_group
from playlake.operators.sequences import with_previous
from playlake.plans.events import deduplicate_plays, user_rows
from playlake.scratch import materialize

# Weight of the global list, expressed as an equivalent number of plays of one artist.
POPULARITY_WEIGHT = 50
SLOTS_PER_CHUNK = 100_000

_GLOBAL_LIST_KEY = ""
_USER_LIST_KEY = ("user_id", "first_slot")


def recommend(log: DataFrame, cutoff: date, top_n: int = 10) -> DataFrame:
    """Rank each user's `top_n` unplayed titles, based on plays before `cutoff`."""
    past_events = user_rows(log).filter(
        all_non_empty("song") & (F.col("ts") < epoch_ms(cutoff))
    )
    plays = deduplicate_plays(
        past_events, "user_id", "song", null_if_empty("artist").alias("artist")
    )
    history = materialize(plays.groupBy("user_id", "song", "artist").count())
    slots = _build_candidate_lists(history)
    played_slots = materialize(
        lookup_join(history.drop("artist"), slots, ["song"])
        .groupBy(*_USER_LIST_KEY, "end_slot", "is_artist", "slot")
        .agg(F.sum("count").alias("plays"))
    )
    weight = F.when(F.col("is_artist"), F.sum("plays")).otherwise(POPULARITY_WEIGHT)
    affinities = played_slots.groupBy(*_USER_LIST_KEY, "end_slot", "is_artist").agg(
        weight.alias("weight")
    )
    candidates = materialize(
        _find_first_unplayed(played_slots, affinities, top_n).join(
            affinities, list(_USER_LIST_KEY)
        )
    )
    scores = (
        lookup_join(candidates, slots.select("slot", "song", "share"), ["slot"])
        .groupBy("user_id", "song")
        .agg(F.max(F.col("weight") * F.col("share")).alias("score"))
    )
    top_songs = top_per_group(scores, ["user_id"], [F.desc("score"), "song"], top_n)
    return top_songs.select("user_id", "position", "song", "score")


def _build_candidate_lists(history: DataFrame) -> DataFrame:
    """Build the lists with one global `slot` index; each spans [`first_slot`, `end_slot`)."""
    song_artist_counts = history.groupBy("song", "artist").count()
    songs = song_artist_counts.groupBy("song").agg(
        F.max(F.struct("count", "artist")).artist.alias("artist"),
        F.sum("count").alias("audience"),
    )
    list_key = F.explode(F.array_compact(F.array("artist", F.lit(_GLOBAL_LIST_KEY))))
    list_entries = songs.select(list_key.alias("shelf"), "song", "audience")
    slots = number_rows(
        list_entries.orderBy("shelf", F.desc("audience"), "song"), "slot"
    )
    list_stats = slots.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        (F.max("slot") + 1).alias("end_slot"),
        F.sum("audience").alias("shelf_audience"),
    )
    return materialize(
        lookup_join(slots, materialize(list_stats), ["shelf"]).select(
            "slot",
            "song",
            "first_slot",
            "end_slot",
            (F.col("shelf") != _GLOBAL_LIST_KEY).alias("is_artist"),
            (F.col("audience") / F.col("shelf_audience")).alias("share"),
        )
    )


def _find_first_unplayed(
    played_slots: DataFrame, affinities: DataFrame, top_n: int
) -> DataFrame:
    """Find the first `top_n` unplayed slots per user and list from gaps between played slots."""
    boundaries = played_slots.select(*_USER_LIST_KEY, "slot").union(
        affinities.select(*_USER_LIST_KEY, "end_slot")
    )
    gap_start = F.coalesce(F.col("previous.slot") + 1, "first_slot")
    gap_end = F.least("slot", gap_start + top_n) - 1
    unplayed_slots = (
        with_previous(boundaries, _USER_LIST_KEY, ["slot"], SLOTS_PER_CHUNK)
        .filter(gap_start <= gap_end)
        .select(
            *_USER_LIST_KEY, F.explode(F.sequence(gap_start, gap_end)).alias("slot")
        )
    )
    return top_per_group(unplayed_slots, _USER_LIST_KEY, ["slot"], top_n).drop(
        "position"
    )
