"""Basic star schema reports: table previews, user counts and play counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.text import null_if_empty
from playlake.operators.facets import count_facets
from playlake.operators.ranking import number_rows


def preview(df: DataFrame, sort_key: str, size: int = 10) -> DataFrame:
    """Take `size` arbitrary rows, then number them by `sort_key`. This is not a top-N query."""
    position = F.row_number().over(Window.orderBy(sort_key))
    return df.limit(size).select(position.alias("position"), "*")


def user_counts(users: DataFrame) -> DataFrame:
    """Count the rows of the users table per level and gender. A user can have multiple rows."""
    return users.groupBy("level", "gender").agg(F.count("*").alias("user_rows"))


def user_totals(users: DataFrame) -> DataFrame:
    """Count user rows and distinct user IDs per level, per gender and overall."""
    user_count = F.count_distinct(null_if_empty("user_id")).alias("user_ids")
    subtotals = count_facets(
        users, [], {"level": ["level"], "gender": ["gender"]}, user_count
    ).select(
        F.col("facet").alias("scope"),
        F.coalesce("level", "gender").alias("category"),
        F.col("count").alias("user_rows"),
        "user_ids",
    )
    # Unlike a grouping set, a global aggregate returns a row even when the table is empty.
    return subtotals.union(
        users.agg(F.lit("all"), F.lit(None), F.count("*"), user_count)
    )


def user_crosstab(users: DataFrame) -> DataFrame:
    """Count user rows per level and gender, with subtotals and a grand total, in one pass.

    `all_levels` and `all_genders` distinguish subtotal rows from groups with a null key.
    """
    return users.cube("level", "gender").agg(
        (F.grouping("level") == 1).alias("all_levels"),
        (F.grouping("gender") == 1).alias("all_genders"),
        F.count("*").alias("user_rows"),
    )


def play_counts(songplays: DataFrame, *keys: str) -> DataFrame:
    """Count stored songplays by `keys`. If not yet written, `star.count_songplays` is cheaper."""
    return songplays.groupBy(*keys).agg(F.count("*").alias("plays"))


def usage_reports(users: DataFrame, songplays: DataFrame) -> DataFrame:
    """Union three reports: `users` by level and gender, and `songs` and `song_levels` play counts.

    Null keys form their own group, and columns that a `report` does not group by are null. The
    fact table is scanned once, since per-song counts are rolled up from the per-level counts.
    """
    null_string = F.lit(None).cast("string")
    user_report = user_counts(users).select(
        F.lit("users"), null_string, "level", "gender", "user_rows"
    )
    report_name = F.when(F.grouping("level") == 1, "songs").otherwise("song_levels")
    song_reports = (
        play_counts(songplays, "song_id", "level")
        .groupingSets([["song_id"], ["song_id", "level"]], "song_id", "level")
        .agg(report_name.alias("report"), F.sum("plays").alias("plays"))
        .select("report", "song_id", "level", null_string, "plays")
    )
    return user_report.union(song_reports).toDF(
        "report", "song_id", "level", "gender", "row_count"
    )


def most_played(song_plays: DataFrame, size: int = 10) -> DataFrame:
    """Return the top `size` songs by `plays`. Each partition emits only its local top N."""
    return song_plays.orderBy(F.desc("plays"), F.asc_nulls_last("song_id")).limit(size)


def add_sort_position(df: DataFrame, *keys: str) -> DataFrame:
    """Add the `position` of each row in ascending order of `keys`, with nulls last."""
    return number_rows(df.orderBy(*map(F.asc_nulls_last, keys)), "position")
