"""SimHash near-duplicate detection using an exact Hamming distance search over fingerprint tiles.

Fingerprints are deduplicated first, so a large group of exact copies costs one comparison. The
distinct fingerprints are packed into tiles by population count. If two fingerprints are within the
radius, so are their population counts, so tile pairs with a larger difference are pruned. The
remaining pairs are compared exhaustively using XOR and popcount.

This pruning alone would only halve a quadratic cost, so the bits are also split into `radius + k`
blocks. Near-duplicate fingerprints match in at least k blocks, so each combination of k blocks
defines a table in which tiles are compared only if they match on those blocks (Manku et al.:
Detecting Near-Duplicates for Web Crawling, WWW 2007). Larger corpora use a larger k to limit the
candidates per tile. Neither pruning rule introduces false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playlake.functions import keys
from playlake.llm.batches import apply_in_slices
from playlake.llm.expressions import empty_if_null
from playlake.operators.graphs import connected_components
from playlake.operators.joins import lookup_join
from playlake.scratch import materialize

HASH_SEED = 42

_SHINGLES_PER_STEP = 1 << 16
# Small enough for the output of one XOR to fit in the CPU cache.
_COMPARISONS_PER_STEP = 1 << 16
_BUCKET_COLUMNS = ["table", "shared_bits", "population"]


@dataclass(frozen=True)
class SimHash:
    """Clusters documents whose fingerprints are within a Hamming distance of `radius`.

    Text is lowercased (ASCII only) and split on ASCII whitespace. A fingerprint bit is set if it is
    set in more than half of the shingles' XXH64 hashes. Text is never truncated, and text with fewer
    than `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0 and is
    matched like any other. `tile_size` only affects how the work is partitioned.
    """

    shingle_words: int = 3
    radius: int = 3
    tile_size: int = 8192
    key: str = "doc_id"
    text: str = "text"

    def __post_init__(self):
        if not 0 <= self.radius <= 64 or min(self.shingle_words, self.tile_size) < 1:
            raise ValueError(
                "The radius is 0 to 64 bits, and shingles and tiles cannot be empty"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, bigint `fingerprint` and `component_id`.

        `component_id` is the minimum key in the connected component, or null if all its keys are
        null. Duplicate rows are preserved, other columns are ignored, and empty input returns an
        empty DataFrame.
        """
        fingerprints = materialize(
            docs.select(F.col(self.key).alias("key"), self._fingerprint())
        )
        component_mins = materialize(self._least_reachable(fingerprints, F.col("key")))
        return lookup_join(fingerprints, component_mins, ["fingerprint"]).select(
            F.col("key").alias(self.key),
            "fingerprint",
            F.col("least").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster, the one with the minimum key, preserving all columns.

        Null keys sort last. Ties on the key are broken by a hash of the text, and any remaining
        ties are broken arbitrarily.
        """
        row_hash_cols = keys.fingerprint([self.key, self.text])
        key = F.col(self.key).alias("key")
        fingerprints = materialize(
            docs.select(key, *row_hash_cols, self._fingerprint())
        )
        sort_key = F.struct(
            F.isnull("key").alias("is_null"), "key", *keys.FINGERPRINT_COLUMNS
        )
        component_mins = self._least_reachable(fingerprints, sort_key)
        canonical_keys = component_mins.filter(F.col("own") == F.col("least")).select(
            "least.*"
        )
        canonical_keys = materialize(canonical_keys.select(*keys.FINGERPRINT_COLUMNS))
        hashed_docs = docs.select(*row_hash_cols, F.struct("*").alias("row"))
        canonical_docs = lookup_join(
            hashed_docs,
            canonical_keys,
            keys.FINGERPRINT_COLUMNS,
            "semi",
            key_source=fingerprints,
        )
        return canonical_docs.dropDuplicates(list(keys.FINGERPRINT_COLUMNS)).select(
            "row.*"
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) connecting near-duplicate fingerprints.

        The input must be materialized and have distinct `fingerprint` values. Each tile pair emits
        a spanning forest of its matches rather than every edge of a dense cluster.
        """
        tiles = materialize(self._tiles(fingerprints))
        popcount_offsets = F.explode(F.sequence(F.lit(0), F.lit(self.radius)))
        left_tiles = tiles.toDF(*_BUCKET_COLUMNS, "left_shard", "left").withColumn(
            "gap", popcount_offsets
        )
        left_tiles = left_tiles.withColumn(
            "population", F.col("population") + F.col("gap")
        )
        # Enumerate shard pairs before the join to spread a skewed bucket's tile pairs across tasks.
        tile_keys = tiles.select(*_BUCKET_COLUMNS, "shard")
        pair_keys = left_tiles.drop("left").join(tile_keys, _BUCKET_COLUMNS)
        pair_keys = pair_keys.filter(
            (F.col("gap") > 0) | (F.col("left_shard") <= F.col("shard"))
        )
        tile_pairs = pair_keys.join(
            left_tiles, [*_BUCKET_COLUMNS, "left_shard", "gap"]
        ).join(tiles, [*_BUCKET_COLUMNS, "shard"])
        compare_tiles = partial(_link_tiles, self.radius)
        return tile_pairs.select("left", "members").mapInArrow(
            compare_tiles, "a long, b long"
        )

    def _fingerprint(self) -> Column:
        fingerprint_fn = partial(_compute_fingerprints, self.shingle_words)
        return apply_in_slices(fingerprint_fn, "long", empty_if_null(self.text)).alias(
            "fingerprint"
        )

    def _tiles(self, fingerprints: DataFrame) -> DataFrame:
        """Pack fingerprints into arrays of up to roughly `tile_size` elements, once per table."""
        masks = build_table_masks(self.radius, fingerprints.count() / self.tile_size)
        masked_cols = (
            F.col("fingerprint").bitwiseAND(mask)
            for mask in masks.view(np.int64).tolist()
        )
        bucketed = fingerprints.select(
            "fingerprint",
            F.posexplode(F.array(*masked_cols)).alias("table", "shared_bits"),
            F.bit_count("fingerprint").alias("population"),
        )
        shard_counts = bucketed.groupBy(*_BUCKET_COLUMNS).agg(
            F.ceil(F.count("*") / self.tile_size).alias("shards")
        )
        oversized_buckets = materialize(shard_counts.filter(F.col("shards") > 1))
        shard = keys.hash_bucket(["fingerprint"], F.coalesce("shards", F.lit(1))).alias(
            "shard"
        )
        tiles = lookup_join(
            bucketed, oversized_buckets, _BUCKET_COLUMNS, "left"
        ).groupBy(*_BUCKET_COLUMNS, shard)
        return tiles.agg(F.collect_list("fingerprint").alias("members"))

    def _least_reachable(self, fingerprints: DataFrame, value: Column) -> DataFrame:
        """Return the minimum `value` for each `fingerprint` (`own`) and its component (`least`)."""
        fingerprint_mins = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(value).alias("own"))
        )
        roots = connected_components(self.links(fingerprint_mins)).toDF(
            "fingerprint", "root"
        )
        with_roots = fingerprint_mins.join(roots, "fingerprint", "left")
        with_roots = materialize(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        component_mins = with_roots.groupBy("root").agg(F.min("own").alias("least"))
        return lookup_join(with_roots, component_mins, ["root"]).drop("root")


def build_table_masks(radius: int, num_tiles: float) -> np.ndarray:
    """Return bit masks such that any two fingerprints within `radius` match under at least one.

    Requiring more matching blocks takes more tables but partitions each more finely. The block
    count is chosen to minimize tile pairs for a corpus that fills `num_tiles` tiles. A single tile
    needs no blocking.
    """

    def get_block_width(num_matching: int) -> int:
        return 64 // max(radius + num_matching, 1)

    def estimate_pairs_per_tile(num_matching: int) -> float:
        num_buckets = 2 ** (num_matching * get_block_width(num_matching))
        return math.comb(radius + num_matching, num_matching) * max(
            num_tiles / num_buckets, 1
        )

    num_matching = (
        min(range(1, 65 - radius), key=estimate_pairs_per_tile, default=0)
        if num_tiles > 1
        else 0
    )
    block_width = get_block_width(num_matching)
    max_mask_bits = math.ceil(math.log2(max(num_tiles, 1)))
    masks = []
    for blocks in combinations(range(radius + num_matching), num_matching):
        bits = [
            block * block_width + offset
            for block in blocks
            for offset in range(block_width)
        ]
        masks.append(sum(1 << bit for bit in bits[:max_mask_bits]))
    return np.array(masks, np.uint64)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        hashes = np.fromiter(digests, np.uint64)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            chunk = hashes[start : start + _SHINGLES_PER_STEP]
            bit_counts += (
                np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
            )
        bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(bits).view(np.int64))


def _link_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for left, right in zip(*batch.columns):
            forests.append(
                _build_spanning_forest(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
            )
        yield pa.record_batch(list(np.hstack(forests)), names=["a", "b"])


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Compare two tiles and return a 2 x N array of matched fingerprints and their roots."""
    nodes = np.concatenate([left, right])
    roots = np.arange(len(nodes))
    rows_per_step = max(_COMPARISONS_PER_STEP // len(right), 1)
    for start in range(0, len(left), rows_per_step):
        diff_bits = (left[start : start + rows_per_step, None] ^ right).view(np.uint64)
        left_indices, right_indices = np.divmod(
            np.flatnonzero(np.bitwise_count(diff_bits) <= radius), len(right)
        )
        roots = _union_trees(roots, start + left_indices, len(left) + right_indices)
    forest = np.stack([nodes, nodes[roots]])
    return forest[:, forest[0] != forest[1]]


def _union_trees(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of `a[i]` and `b[i]` for all i, with full path compression."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
