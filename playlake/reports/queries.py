"""Query entry points that run each report against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playlake.functions.calendar import in_time_range
from playlake.plans import star
from playlake.reports import (
    audience,
    charts,
    sessions,
    sketches,
    star_counts,
    subscriptions,
    traffic,
)
from playlake.scratch import new_folder
from playlake.sources.inputs import listen_log, song_catalog
from playlake.sources.parquet import Table


def songs_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows of the songs table, sorted by song ID."""
    return star_counts.preview(
        star.build_songs(song_catalog(spark, data_dir)), "song_id"
    )


def users_by_level_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the users table per level and gender."""
    return star_counts.user_counts(star.build_users(listen_log(spark, data_dir)))


def user_totals_by_level_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user rows and distinct user IDs per level, per gender and overall."""
    return star_counts.user_totals(star.build_users(listen_log(spark, data_dir)))


def marginal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the users table by level and gender, with subtotals and a grand total."""
    return star_counts.user_crosstab(star.build_users(listen_log(spark, data_dir)))


def plays_per_song(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Count one year's songplays per song."""
    return _yearly_song_plays(spark, data_dir, year)


def plays_per_song_level_sorted(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Count one year's songplays per song and level, with row numbers ordered by those keys."""
    counts = _yearly_song_plays(spark, data_dir, year, "level")
    return star_counts.add_sort_position(counts, "song_id", "level")


def stored_plays_per_song_level(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Write the fact table, then count plays per song and level from one year's partitions."""
    log = listen_log(spark, data_dir)
    catalog = song_catalog(spark, data_dir)
    fact_table = Table(spark, new_folder(spark, "lake"), star.SONGPLAYS)
    fact_table.overwrite(star.build_songplays(log, catalog))
    return star_counts.play_counts(fact_table.read(year=year), "song_id", "level")


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten songs by all-time songplay count."""
    log = listen_log(spark, data_dir)
    catalog = song_catalog(spark, data_dir)
    counts = star.count_songplays(log, catalog, by_play=[], by_record=["song_id"])
    return star_counts.most_played(counts)


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each week's twenty most played songs, with their previous week's position."""
    return charts.weekly_chart(listen_log(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most played artists per listener location."""
    return charts.local_artist_charts(
        listen_log(spark, data_dir), song_catalog(spark, data_dir)
    )


def artist_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly listening time, share and month-over-month change in plays."""
    return charts.monthly_artist_shares(listen_log(spark, data_dir))


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog songs and their free and paid plays per release decade."""
    return charts.demand_by_decade(
        listen_log(spark, data_dir), song_catalog(spark, data_dir)
    )


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all catalog songs by play count, with the cumulative share of plays."""
    return charts.long_tail(listen_log(spark, data_dir), song_catalog(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active listeners and new listeners per day."""
    return audience.rolling_active_users(listen_log(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's play volume, activity metrics, paid share and top artist."""
    return audience.listener_profiles(listen_log(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention for each registration-week cohort."""
    return audience.weekly_retention(listen_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session."""
    return sessions.summarize_sessions(listen_log(spark, data_dir))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users with concurrent sessions."""
    return sessions.find_shared_accounts(listen_log(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each song is skipped."""
    return sessions.skip_rates(listen_log(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel by gender: free play, upgrade page view, order, paid play."""
    return subscriptions.funnel_by_gender(listen_log(spark, data_dir))


def paid_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count end-of-day free and paid users, along with daily upgrades and downgrades."""
    return subscriptions.daily_subscribers(listen_log(spark, data_dir))


def last_song_before_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's play count and last song in the week before each upgrade order."""
    return subscriptions.listening_before_upgrades(listen_log(spark, data_dir))


def listening_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free and paid plays for every hour of the week."""
    return traffic.plays_by_hour_of_week(listen_log(spark, data_dir))


def platform_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down usage and error rate by platform and subscription level."""
    return traffic.usage_by_platform(listen_log(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent plays in each hour."""
    return traffic.hourly_peak_concurrency(listen_log(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an HLL sketch per artist and month, then estimate monthly and overall listeners."""
    table = Table(spark, new_folder(spark, "lake"), sketches.LISTENER_SKETCHES)
    table.overwrite(sketches.monthly_listener_sketches(listen_log(spark, data_dir)))
    return sketches.estimate_listeners(table.read())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles for free, paid and all sessions."""
    return sketches.session_length_percentiles(listen_log(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter titles (at least 0.1% of all play rows) in bounded memory."""
    return sketches.find_frequent_titles(listen_log(spark, data_dir))


def _yearly_song_plays(
    spark: SparkSession, data_dir: str, year: int, *by_play: str
) -> DataFrame:
    log = listen_log(spark, data_dir).filter(
        in_time_range("ts", date(year, 1, 1), date(year + 1, 1, 1))
    )
    return star.count_songplays(
        log, song_catalog(spark, data_dir), by_play, by_record=["song_id"]
    )
