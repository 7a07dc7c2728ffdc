"""Test sketches against exact results and models against held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import islice, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playlake.functions.calendar import (
    DAY_MS,
    HOUR_MS,
    HOURS_PER_WEEK,
    WEEK_MS,
    epoch_ms,
)
from playlake.models import queries as models
from playlake.models.forecast import forecast_week
from playlake.models.recommendations import POPULARITY_WEIGHT, recommend
from playlake.models.release_years import estimate_years
from playlake.models.segments import DAY_PARTS, segment_listeners
from playlake.models.user_outcomes import (
    predict_churn,
    predict_upgrades,
    build_monthly_user_features,
)
from playlake.reports import sketches
from playlake.sources.inputs import listen_log
from tests.compare import collect_sorted_rows, run_sql
from tests.rows import NOON_MS, make_catalog, make_event, make_log, to_epoch_ms, record

CUTOFF_MS = epoch_ms(models.CUTOFF)
UNUSABLE_ROWS = [
    make_event(user_id=""),
    make_event(user_id=None),
    make_event(user_id="undated", ts=None),
]


@pytest.fixture(scope="module")
def log(spark, large_sample_data):
    return listen_log(spark, large_sample_data)


def generate_plays(spark, num_rows: int, **column_exprs: str):
    """Generate synthetic plays whose columns are SQL expressions over the row number `id`."""
    column_exprs = {
        "page": "'NextSong'",
        "ts": f"{NOON_MS}L",
        "user_id": "string(id)",
        **column_exprs,
    }
    return spark.range(num_rows).withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )


def test_listener_sketches_are_accurate_and_compact(spark):
    plays_df = generate_plays(
        spark,
        200_000,
        user_id="string(id div 2)",
        artist="string(length(string(id div 2)))",
        ts=f"IF(id % 2 = 0, {NOON_MS}L, {to_epoch_ms('2018-12-01')}L)",
    )
    sketches_df = sketches.monthly_listener_sketches(plays_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 10_000
    estimates = collect_sorted_rows(sketches.estimate_listeners(sketches_df))
    expected_listeners = {"1": 10, "2": 90, "3": 900, "4": 9_000, "5": 90_000}
    assert [row[1] for row in estimates] == ["2018-11", "2018-12", "all"] * len(
        expected_listeners
    )
    for artist, _, _, listeners in estimates:
        assert listeners == pytest.approx(expected_listeners[artist], rel=0.04)


@pytest.mark.parametrize("sessions", [1, 7, 30_000])
def test_session_percentiles_are_observed_lengths_within_rank_tolerance(
    spark, sessions
):
    plays_df = generate_plays(
        spark,
        2 * sessions,
        user_id="'1'",
        session_id="id div 2",
        ts="(id % 2) * (id div 2) * (id div 2)",
        level="IF(id % 6 = 0, 'paid', NULL)",
    )
    lengths_by_segment = {
        "all": [i**2 for i in range(sessions)],
        "paid": [i**2 for i in range(sessions) if i % 3 == 0],
        "free": [i**2 for i in range(sessions) if i % 3],
    }
    estimates = collect_sorted_rows(sketches.session_length_percentiles(plays_df))
    assert len(estimates) == 5 * sum(map(bool, lengths_by_segment.values()))
    for segment, percentile, count, length in estimates:
        assert count == len(lengths_by_segment[segment])
        assert length in lengths_by_segment[segment]
        assert (
            bisect_left(lengths_by_segment[segment], length)
            <= (percentile + 0.5) / 100 * count
        )
        assert (
            bisect_right(lengths_by_segment[segment], length)
            >= (percentile - 0.5) / 100 * count
        )


def test_finds_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    song_expr = """CASE WHEN id % 4 = 0 THEN 'hit' WHEN id % 1000 = 1 THEN ''
                   WHEN id % 2500 = 2 THEN 'too rare' WHEN id < 500000 THEN string(id) END"""
    actual = collect_sorted_rows(
        sketches.find_frequent_titles(generate_plays(spark, 500_000, song=song_expr))
    )
    assert [(song, total) for song, _, total in actual] == [
        ("", 500_000),
        ("hit", 500_000),
    ]
    assert [play_count for _, play_count, _ in actual] == pytest.approx(
        [500, 125_000], abs=250
    )


def test_frequent_title_counts_are_exact_for_small_input(spark):
    events = [
        make_event(),
        make_event(),
        make_event(song="B"),
        make_event(song=None),
        make_event(page="Home"),
    ]
    assert collect_sorted_rows(
        sketches.find_frequent_titles(make_log(spark, events))
    ) == [("B", 1, 3), ("Intro", 2, 3)]


def test_recommendations_outperform_popularity_baseline(log, large_sample_data):
    plays_sql = f"""SELECT DISTINCT ts >= {CUTOFF_MS}, user_id, song FROM listen_log
                WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> '' AND song <> ''"""
    train_songs = defaultdict(set)
    holdout_songs = defaultdict(set)
    for is_holdout, user, song in collect_sorted_rows(
        run_sql(plays_sql, large_sample_data)
    ):
        (holdout_songs if is_holdout else train_songs)[user].add(song)
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline_hits = sum(
        len(
            holdout_songs[user].intersection(
                islice((song for song in popular_songs if song not in played_songs), 10)
            )
        )
        for user, played_songs in train_songs.items()
    )

    result_pdf = recommend(log, models.CUTOFF).toPandas().sort_values("position")
    assert set(result_pdf.user_id) == set(train_songs)
    hits = 0
    for user, recommendations in result_pdf.groupby("user_id"):
        assert list(recommendations.position) == list(range(1, 11))
        assert recommendations.score.is_monotonic_decreasing
        assert (
            len(
                {song for song in recommendations.song if song in listener_counts}
                - train_songs[user]
            )
            == 10
        )
        hits += len(holdout_songs[user].intersection(recommendations.song))
    assert hits > baseline_hits


def test_recommends_only_unplayed_titles_from_before_cutoff(spark):
    events = [
        make_event(song="A"),
        make_event(song="B", artist=None),
        make_event(song="C", artist=""),
    ]
    events += [
        make_event(user_id="2", song="B"),
        make_event(user_id="2", song="A", ts=CUTOFF_MS),
    ]
    events += [
        make_event(user_id="3", song="D", ts=CUTOFF_MS),
        make_event(user_id="", song="E"),
    ]
    events += [make_event(song="")]
    recommendations_df = recommend(make_log(spark, events), models.CUTOFF).select(
        "user_id", "song"
    )
    assert collect_sorted_rows(recommendations_df) == [("2", "A"), ("2", "C")]


def test_recommendations_match_brute_force_scoring(cluster_like):
    rng = random.Random(12)
    artist_by_song = {f"Song {i}": f"Artist {i % 5}" for i in range(40)}
    songs = rng.choices(list(artist_by_song), weights=range(40, 0, -1), k=600)
    plays = [(str(rng.choice([0, 0, 0, *range(20)])), song) for song in songs]
    listener_counts = Counter(song for _, song in set(plays))
    artist_totals = Counter(map(artist_by_song.get, listener_counts.elements()))
    expected = []
    for user in sorted({user for user, _ in plays}):
        played_songs = [song for listener, song in plays if listener == user]
        plays_by_artist = Counter(map(artist_by_song.get, played_songs))
        scores = {
            song: max(
                plays_by_artist[artist_by_song[song]]
                * (count / artist_totals[artist_by_song[song]]),
                POPULARITY_WEIGHT * (count / listener_counts.total()),
            )
            for song, count in listener_counts.items()
            if song not in played_songs
        }
        top_songs = sorted((-score, song) for song, score in scores.items())[:10]
        expected += [
            (user, rank, song, -score)
            for rank, (score, song) in enumerate(top_songs, start=1)
        ]

    events = [
        make_event(user_id=user, song=song, artist=artist_by_song[song], ts=NOON_MS + i)
        for i, (user, song) in enumerate(plays)
    ]
    log_df = make_log(cluster_like, [*events, *events[:50], *UNUSABLE_ROWS])
    assert collect_sorted_rows(recommend(log_df, models.CUTOFF)) == expected


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize(
    ("predict", "outcome", "least_area"),
    [(predict_upgrades, "upgraded", 0.65), (predict_churn, "churned", 0.62)],
)
def test_outcome_models_meet_minimum_auc_without_data_leakage(
    log, predict, outcome, least_area
):
    result_pdf, history_only_pdf = (
        predict(events_df, models.CUTOFF).toPandas().sort_values("user_id")
        for events_df in (log, log.where(F.col("ts") < CUTOFF_MS))
    )
    assert area_under_roc(result_pdf.probability, result_pdf[outcome]) >= least_area
    assert result_pdf.probability.mean() == pytest.approx(
        result_pdf[outcome].mean(), abs=0.1
    )
    assert list(history_only_pdf.probability) == pytest.approx(
        list(result_pdf.probability), abs=2e-6
    )


def test_predicts_churn_for_one_time_visitors_and_upgrades_for_upgrade_page_viewers(
    spark,
):
    events = list(UNUSABLE_ROWS)
    for month, i in product(("2018-10", "2018-11", "2018-12"), range(10)):
        first_seen_ms = to_epoch_ms(f"{month}-03") + i * DAY_MS
        visitor, retained_user, upgrading_user = (
            f"{kind} {month} {i}" for kind in ("visit", "stay", "keen")
        )
        events += [make_event(user_id=visitor, ts=first_seen_ms)] * 2
        for user in (retained_user, upgrading_user):
            events += [
                make_event(user_id=user, ts=ts)
                for ts in range(first_seen_ms, to_epoch_ms("2019-02-01"), WEEK_MS)
            ]
        events.append(
            make_event(
                user_id=upgrading_user,
                ts=first_seen_ms + DAY_MS,
                page="Upgrade",
                level=None,
            )
        )
        events.append(
            make_event(
                user_id=upgrading_user,
                ts=first_seen_ms + 5 * WEEK_MS,
                page="Submit Upgrade",
            )
        )
    for predict, outcome in (
        (predict_churn, "churned"),
        (predict_upgrades, "upgraded"),
    ):
        predictions_df = predict(make_log(spark, events), models.CUTOFF)
        new_users_pdf = predictions_df.where(
            F.col("user_id").contains("2018-12")
        ).toPandas()
        assert len(new_users_pdf) == 3 * new_users_pdf[outcome].sum() == 30
        assert area_under_roc(new_users_pdf.probability, new_users_pdf[outcome]) == 1


@pytest.mark.parametrize("habits", [1, 4])
def test_segments_listeners_by_time_of_day(spark, habits):
    events = [
        make_event(
            user_id=f"{day_part} {user}", ts=day * DAY_MS + day_part * 6 * HOUR_MS
        )
        for day_part, user, day in product(range(habits), range(5), (0, 1, 1))
    ]
    segments_df = segment_listeners(make_log(spark, events + UNUSABLE_ROWS))
    pairs = set(
        collect_sorted_rows(segments_df.select(F.substring("user_id", 1, 1), "segment"))
    )
    assert len(pairs) == len({segment for _, segment in pairs}) == habits


def test_monthly_features_cover_every_month_through_cutoff(spark):
    features_df = build_monthly_user_features(
        make_log(spark, [make_event(ts=to_epoch_ms("2018-03-20"))]), models.CUTOFF
    )
    assert [
        day.month for (day,) in collect_sorted_rows(features_df.select("month"))
    ] == [*range(4, 13), 1]


def test_segmentation_raises_when_not_converged(log):
    with pytest.raises(RuntimeError, match="did not converge"):
        segment_listeners(log, max_iterations=2)


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, large_sample_data
):
    result_pdf = models.listener_segments(spark, large_sample_data).toPandas()
    points = result_pdf[list(DAY_PARTS)]
    centroids = points.groupby(result_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result_pdf)), result_pdf.segment]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_year_estimates_halve_median_baseline_error(spark, large_sample_data):
    labeled_pdf = (
        models.release_year_estimate(spark, large_sample_data).toPandas().dropna()
    )
    baseline_mae = (
        (labeled_pdf.known_year - labeled_pdf.known_year.median()).abs().mean()
    )
    assert (
        labeled_pdf.known_year - labeled_pdf.estimated_year
    ).abs().mean() <= baseline_mae / 2


def test_year_estimates_are_leave_one_out(spark):
    records = [
        record("S1", year=1950),
        record("S1", year=1960),
        record("S2", year=1990),
    ]
    records += [
        record("S3", year=0),
        record("S4", year=2020, artist_id="", artist_name=None),
    ]
    expected = [
        ("S1", 1960, 1990),
        ("S2", 1990, 1960),
        ("S3", None, 1975),
        ("S4", 2020, 1975),
    ]
    assert collect_sorted_rows(estimate_years(make_catalog(spark, records))) == expected


def test_forecast_outperforms_seasonal_naive_baseline_without_data_leakage(log):
    def run_forecast(events_df) -> pd.DataFrame:
        return (
            forecast_week(events_df, models.FORECAST_START)
            .orderBy("hour_start")
            .toPandas()
        )

    result_pdf = run_forecast(log)
    history_only_pdf = run_forecast(
        log.where(F.col("ts") < epoch_ms(models.FORECAST_START))
    )
    last_week_plays = run_forecast(
        log.withColumn("ts", F.col("ts") + WEEK_MS)
    ).actual_plays
    assert len(result_pdf) == HOURS_PER_WEEK
    assert list(history_only_pdf.forecast_plays) == pytest.approx(
        list(result_pdf.forecast_plays)
    )
    forecast_mae = (result_pdf.forecast_plays - result_pdf.actual_plays).abs().mean()
    assert forecast_mae < (last_week_plays - result_pdf.actual_plays).abs().mean()


def test_forecast_is_exact_for_stable_weekly_seasonality(spark):
    start_ms = epoch_ms(models.FORECAST_START)
    events = [
        make_event(ts=start_ms + day * DAY_MS + hour * HOUR_MS + i)
        for day, (hour, play_count) in product(range(-21, 7), {8: 1, 20: 3}.items())
        for i in range(play_count * (2 if day % 7 >= 5 else 1))
    ]
    log_df = make_log(
        spark, [*events, *events[:9], make_event(ts=None), make_event(page="Home")]
    )
    result_pdf = forecast_week(log_df, models.FORECAST_START).toPandas()
    assert result_pdf.actual_plays.sum() == 36
    assert list(result_pdf.forecast_plays) == pytest.approx(
        list(result_pdf.actual_plays)
    )


def test_forecast_adapts_to_changes_in_volume_and_seasonality(spark):
    start_ms = epoch_ms(models.FORECAST_START)
    events = [make_event(ts=start_ms + day * DAY_MS) for day in range(-70, -35)]
    events += [
        make_event(ts=start_ms + day * DAY_MS + day % 7 * HOUR_MS + i)
        for day, i in product(range(-35, 7), range(5))
    ]
    result_pdf = forecast_week(
        make_log(spark, events), models.FORECAST_START
    ).toPandas()
    assert list(result_pdf.forecast_plays) == pytest.approx(
        list(result_pdf.actual_plays)
    )
