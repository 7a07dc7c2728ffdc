"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from playlake.llm import queries
from playlake.llm.simhash import SimHash, build_table_masks
from playlake.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    make_docs,
    generate_prose,
    with_clashing_columns,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def near_pairs(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    bits = fingerprints.view(np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius)


def collect_links(spark, simhash: SimHash, fingerprints: np.ndarray) -> list[tuple]:
    fingerprints_df = materialize(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    )
    return collect_sorted_rows(simhash.links(fingerprints_df))


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(3, 8192), (3, 4), (1, 40), (6, 40), (10, 6)]
)
def test_tiled_search_matches_brute_force_components(cluster_like, radius, tile_size):
    rng = random.Random(radius)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 40)):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            values.add(value)
    fingerprints = np.array(sorted(values), np.uint64).view(np.int64)
    edges = collect_links(
        cluster_like, SimHash(radius=radius, tile_size=tile_size), fingerprints
    )
    nodes = fingerprints.tolist()
    expected_edges = fingerprints[near_pairs(fingerprints, radius)].tolist()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, expected_edges)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("tiles", [0, 3, 100, 2**16, 1e7, 1e9])
def test_fingerprints_within_radius_match_on_at_least_one_mask(radius, tiles):
    bit_flips = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)
    ]
    is_match = (
        np.array(bit_flips, np.uint64)[:, None] & build_table_masks(radius, tiles)
    ) == 0
    assert is_match.any(axis=1).all()


@pytest.mark.parametrize("fingerprints", [1e4, 1e6, 1e8, 1e9, 1e10, 1e11, 1e12])
def test_comparisons_per_tile_stay_bounded_as_corpus_grows(fingerprints):
    num_tiles = fingerprints / SimHash().tile_size
    buckets_per_table = 2.0 ** np.bitwise_count(build_table_masks(3, num_tiles))
    assert np.maximum(num_tiles / buckets_per_table, 1).sum() <= 20


@pytest.mark.parametrize(
    "setting", [{"radius": -1}, {"shingle_words": 0}, {"tile_size": 0}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        SimHash(**setting)


def test_dense_cluster_is_connected_with_few_edges(spark):
    fingerprints = np.arange(2**12)
    edges = collect_links(spark, SimHash(), fingerprints)
    assert set(
        reference_connected_components(fingerprints.tolist(), edges).values()
    ) == {0}
    assert len(edges) < len(near_pairs(fingerprints, 3)) / 30


def test_query_matches_reference_fingerprints_and_groups(cluster_like, tmp_path):
    near_duplicates = [
        f"{generate_prose(seed % 5, 400)} {generate_prose(seed, seed // 5)}"
        for seed in range(40)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c a b c",
        generate_prose(9, 70_000),
        *[generate_prose(7, 9)] * 200,
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    component_ids = reference_connected_components(
        range(len(texts)), near_pairs(np.array(fingerprints, np.uint64), 3).tolist()
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in component_ids.items()
    )
    data_dir = write_input_tables(tmp_path, documents=make_docs(cluster_like, texts))
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert (
        collect_sorted_rows(queries.near_copy_groups(cluster_like, data_dir))
        == expected
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_keys(spark):
    a, b, c, d = (generate_prose(seed, 30) for seed in range(4))
    rows = [(5, a), (5, a), (5, b), (3, b), (None, a), (None, c), (None, c), (3, d)]
    rows += [(8, None), (9, "")]
    docs = with_clashing_columns(make_docs(spark, rows))
    deduplicated_df = SimHash().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, c), *sorted([(3, b), (3, d)]), (5, a), (8, None)]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected
    groups = collect_sorted_rows(
        SimHash().groups(docs).select("doc_id", "component_id")
    )
    assert groups[:3] == [(None, None), (None, None), (None, 5)]
    assert groups[3:] == [(3, 3), (3, 3), (5, 3), (5, 5), (5, 5), (8, 8), (9, 8)]


def test_empty_input_returns_no_groups(spark):
    assert SimHash().groups(make_docs(spark, [])).collect() == []
