"""Test graph algorithms against single-machine implementations and graphs with known structure."""

import random
from itertools import pairwise

import numpy as np
import pytest

from playlake.discovery.affinities import detect_artist_communities
from playlake.operators.graphs import connected_components, pagerank
from tests.compare import sort_rows, collect_sorted_rows
from tests.rows import make_event, make_dataframe, make_log


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(5).sample(range(10_000), 400)
    chain = nodes[:130]
    star = nodes[130:390]
    cycle = nodes[390:399]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [(nodes[399], nodes[399]), *edges[:20]]
    components = (chain, star, cycle)
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(make_dataframe(spark, edges, "a int, b int"))
    ) == sort_rows(expected)


def test_pagerank_matches_power_iteration(cluster_like):
    num_nodes, damping, iterations = 80, 0.85, 7
    rng = np.random.default_rng(6)
    weights = rng.integers(1, 5, (num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.03
    )
    weights[0, :70] = 1
    weights[60:] = 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        expected = (1 - damping) / num_nodes + damping * expected @ transition_matrix

    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    edges_df = make_dataframe(
        cluster_like, edges, "source bigint, target bigint, weight bigint"
    )
    scores_df = pagerank(
        cluster_like.range(num_nodes).toDF("node"), edges_df, iterations, damping
    )
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected, rel=1e-9
    )


def test_detects_communities_despite_artist_played_by_all_users(spark):
    rng = random.Random(7)
    genre_groups = [
        [f"{genre} {i}" for i in range(8)] for genre in ("folk", "jazz", "rock")
    ]
    events = [
        make_event(artist=None),
        make_event(artist=""),
        make_event(artist="Unheard", user_id=""),
    ]
    for user in range(120):
        noise_artist = rng.choice(rng.choice(genre_groups))
        artists = [*rng.choices(genre_groups[user % 3], k=25), "Star", noise_artist]
        events += [
            make_event(user_id=str(user), artist=name, ts=i)
            for i, name in enumerate(artists)
        ]

    result = collect_sorted_rows(detect_artist_communities(make_log(spark, events)))
    community_by_artist = {artist: label for artist, label, _, _ in result}
    assert set(community_by_artist) == {"Star"}.union(*genre_groups)
    labels_per_genre = [
        {community_by_artist[artist] for artist in group} for group in genre_groups
    ]
    assert [len(labels) for labels in labels_per_genre] == [1, 1, 1]
    assert len(set.union(*labels_per_genre)) == 3
