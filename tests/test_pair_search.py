"""Test operators that avoid all-pairs comparison against brute-force implementations."""

import math
import random
from collections import Counter
from functools import cache
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from playlake.discovery import queries as discovery
from playlake.operators import itemsets
from playlake.operators.edit_distance import edit_distance_join
from playlake.operators.nearest import nearest_neighbours
from playlake.operators.similarity import similar_sets
from tests.compare import sort_rows, collect_sorted_rows, run_sql
from tests.rows import make_dataframe


@cache
def edits(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = edits(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost, edits(left[1:], right) + 1, edits(left, right[1:]) + 1
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_max_edits(cluster_like, max_edits):
    rng = random.Random(8)
    probes, targets = (
        {
            (rng.randrange(2), "".join(rng.choices("ab\U0001f3b5", k=i % 8)))
            for i in range(120)
        }
        for _ in range(2)
    )
    expected = [
        (probe_key, probe, target, edits(probe, target))
        for (probe_key, probe), (target_key, target) in product(probes, targets)
        if probe_key == target_key and edits(probe, target) <= max_edits
    ]
    left = make_dataframe(cluster_like, probes, "key int, probe string")
    right = make_dataframe(cluster_like, targets, "key int, target string")
    matches_df = edit_distance_join(left, right, ["key"], "probe", "target", max_edits)
    assert collect_sorted_rows(matches_df) == sort_rows(expected)


def count_frequent_itemsets(
    spark, baskets: list[set[int]], min_support: int, sizes: list[int]
) -> dict:
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = make_dataframe(spark, rows + rows[:30], "basket int, item int")
    itemsets_df = itemsets.find_frequent_itemsets(
        basket_items_df, ["basket"], "item", min_support, sizes
    )
    itemset_counts = collect_sorted_rows(itemsets_df.select("members.item", "baskets"))
    return {tuple(items): count for items, count in itemset_counts}


@pytest.mark.parametrize("masked_baskets", [4, 63])
def test_frequent_itemsets_match_brute_force_counts(spark, monkeypatch, masked_baskets):
    monkeypatch.setattr(itemsets, "MASKED_BASKETS", masked_baskets)
    rng = random.Random(9)
    baskets = [set(rng.sample(range(25), 16)) for _ in range(7)]
    baskets += [
        set(rng.choices(range(25), range(25, 0, -1), k=i % 7 + 1)) for i in range(150)
    ]
    counts = Counter(
        subset
        for items, size in product(baskets, (2, 4))
        for subset in combinations(sorted(items), size)
    )
    expected = {subset: count for subset, count in counts.items() if count >= 4}
    assert count_frequent_itemsets(spark, baskets, 4, [2, 4]) == expected


def test_counts_large_basket_without_enumerating_all_pairs(spark):
    pairs = [(item, item + 1) for item in range(0, 50_000, 2)]
    baskets = [set(range(50_000)), *map(set, pairs)]
    assert count_frequent_itemsets(spark, baskets, 2, [2]) == dict.fromkeys(pairs, 2)


def great_circle_metres(
    origin: tuple[float, float], destination: tuple[float, float]
) -> int:
    def to_unit_vector(location):
        lat, lon = map(math.radians, location)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(origin), to_unit_vector(destination))
    return round(2 * 6_371_000 * math.asin(min(chord / 2, 1)))


def test_nearest_neighbours_handles_dense_clusters_pole_and_antimeridian(cluster_like):
    rng = random.Random(10)
    points = [(48.1, 11.6)] * 20 + [
        (90.0, 0.0),
        (90.0, 77.0),
        (0.0, 180.0),
        (0.0, -180.0),
    ]
    for stddev in (0.00001, 0.01, 2.0):
        points += [
            (rng.gauss(48.1, stddev), rng.gauss(11.6, stddev)) for _ in range(40)
        ]
    points += [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(15)]
    points += [
        (rng.random(), rng.choice([-1, 1]) * rng.uniform(179, 180)) for _ in range(15)
    ]
    rng.shuffle(points)
    expected = []
    for point_id, point in enumerate(points):
        neighbours = sorted(
            (great_circle_metres(point, other), i)
            for i, other in enumerate(points)
            if i != point_id
        )
        for rank, (distance, neighbour_id) in enumerate(neighbours[:5], start=1):
            if distance <= 100_000:
                expected.append((point_id, rank, neighbour_id, distance))

    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = make_dataframe(
        cluster_like, rows, "id int, latitude double, longitude double"
    )
    points_df = points_df.select("id", F.struct("latitude", "longitude").alias("place"))
    assert collect_sorted_rows(nearest_neighbours(points_df, 5, 100_000)) == expected


def find_all_similar_pairs(sets: dict, min_jaccard: float, min_size: int) -> set[tuple]:
    eligible_sets = sorted(
        (set_id, items) for set_id, items in sets.items() if len(items) >= min_size
    )
    pairs = set()
    for (left_id, left_items), (right_id, right_items) in combinations(
        eligible_sets, 2
    ):
        intersection_size = len(left_items & right_items)
        jaccard = intersection_size / (
            len(left_items) + len(right_items) - intersection_size
        )
        if jaccard >= min_jaccard:
            pairs.add((left_id, right_id, intersection_size, jaccard))
    return pairs


def test_similar_sets_has_exact_scores_and_high_recall(cluster_like):
    rng = random.Random(11)
    sets = {
        set_id: set(rng.sample(range(12), rng.randint(1, 9))) for set_id in range(80)
    }
    sets |= {set_id: {0, 1, 2, 3, 4} for set_id in range(80, 95)}
    sets[95] = set(range(500))
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    set_items_df = make_dataframe(cluster_like, rows + rows[:50], "owner int, item int")
    actual = collect_sorted_rows(
        similar_sets(set_items_df, "owner", "item", min_jaccard=0.6, min_size=3)
    )
    expected = find_all_similar_pairs(sets, 0.6, 3)
    assert len(actual) == len(set(actual) & expected)
    assert len(actual) >= 0.98 * len(expected)


def test_similar_listeners_has_exact_scores_and_high_recall_on_sample_log(
    spark, large_sample_data
):
    user_artists_sql = """SELECT user_id, list(DISTINCT artist) FROM listen_log
                WHERE page = 'NextSong' AND user_id <> '' AND artist <> '' GROUP BY user_id"""
    sets = {
        user: set(artists)
        for user, artists in collect_sorted_rows(
            run_sql(user_artists_sql, large_sample_data)
        )
    }
    actual = collect_sorted_rows(discovery.similar_listeners(spark, large_sample_data))
    expected = find_all_similar_pairs(sets, 0.6, 5)
    assert len(actual) == len(set(actual) & expected)
    assert len(actual) >= 0.98 * len(expected) > 0
