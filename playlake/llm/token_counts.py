"""Exact token counts for a byte-level BPE tokenizer, without encoding whole documents.

A byte-level BPE tokenizer splits text into pre-tokens and never merges across their boundaries.
Each distinct pre-token in the corpus is therefore encoded once, and a document's token count is the
sum of each pre-token's frequency times its number of BPE tokens.

The join is split in two. A bounded set of the most frequent pre-tokens is broadcast to every task.
These account for nearly all of the text and all of the skew. Only rare pre-tokens need a shuffle
join.
"""

import json
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlake.llm.batches import apply_in_slices, get_lengths, iter_slice_bounds
from playlake.llm.expressions import empty_if_null
from playlake.llm.pre_tokens import pre_tokens
from playlake.operators.joins import lookup_join
from playlake.scratch import materialize
from playlake.session import session_settings

Split = Callable[[pa.Array], pa.Array]

MAX_COMMON_BYTES = 64

_TEXT_BYTES_PER_SLICE = 3 << 20
_ENCODED_BYTES_PER_SLICE = 1 << 16
# Limit memory use: the JVM and Python each hold a batch, and Python also holds its pre-token arrays.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_common: int = 500_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, `n_bytes` and `n_tokens`, matching the tokenizer on the full text.

    Special tokens are not added, but one that appears literally in the text counts as that token.
    Up to `max_common` pre-tokens of at most `MAX_COMMON_BYTES` each are broadcast; these limits do
    not affect the counts.

    Null or empty text has zero tokens. Rows are counted independently, even with duplicate or null
    keys. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    raw_text = empty_if_null(text)
    valid_text = F.make_valid_utf8(raw_text)
    pre_tokenize = partial(pre_tokens, added_tokens=_get_added_tokens(tokenizer))

    piece_count = apply_in_slices(
        partial(_count_pieces, tokenizer),
        "int",
        "pre_token",
        slice_length=_ENCODED_BYTES_PER_SLICE,
    )
    texts = docs.select(valid_text.alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_pre_tokens, pre_tokenize), "pre_token string, count long"
    )
    vocabulary = partial_counts.groupBy("pre_token").agg(F.sum("count").alias("count"))
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        vocabulary = materialize(vocabulary.withColumn("pieces", piece_count))
    is_common = _is_common(vocabulary, max_common)

    counts_struct = apply_in_slices(
        partial(
            _tally,
            pre_tokenize,
            vocabulary.filter(is_common).select("pre_token", "pieces").toArrow(),
        ),
        "struct<common_tokens: long, rare: array<struct<pre_token: string, frequency: long>>>",
        valid_text,
        slice_length=_TEXT_BYTES_PER_SLICE,
    )
    n_bytes = F.octet_length(raw_text).cast("long").alias("n_bytes")
    doc_counts = docs.select(
        F.col(key).alias("key"), n_bytes, counts_struct.alias("tally")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        doc_counts = materialize(doc_counts.select(row_id, "key", "n_bytes", "tally.*"))

    rare_counts = doc_counts.select("row", F.inline("rare"))
    rare_counts = lookup_join(rare_counts, vocabulary.filter(~is_common), ["pre_token"])
    rare_counts = rare_counts.groupBy("row").agg(
        F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens")
    )
    n_tokens = (F.col("common_tokens") + F.zeroifnull("rare_tokens")).alias("n_tokens")
    return doc_counts.join(rare_counts, "row", "left").select(
        F.col("key").alias(key), "n_bytes", n_tokens
    )


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Validate that pre-tokenization is plain byte-level and return the added tokens."""
    config = json.loads(tokenizer.to_str())
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or not expected.items() <= (config["pre_tokenizer"] or {}).items()
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Only tokenizers with the plain byte-level split can be counted this way"
        )
    return [token["content"] for token in added_tokens]


def _is_common(vocabulary: DataFrame, max_common: int) -> Column:
    """Return a predicate selecting up to `max_common` of the most frequent short pre-tokens."""
    is_short = F.octet_length("pre_token") <= MAX_COMMON_BYTES
    # The histogram stays small: n pre-token occurrences give at most about sqrt(2n) distinct counts.
    histogram = (
        vocabulary.filter(is_short).groupBy("count").agg(F.count("*").alias("entries"))
    )
    cumulative_entries = F.sum("entries").over(Window.orderBy(F.desc("count")))
    excluded_counts = histogram.select(
        F.when(cumulative_entries > max_common, F.col("count")).alias("count")
    )
    return is_short & (
        F.col("count") > excluded_counts.agg(F.zeroifnull(F.max("count"))).first()[0]
    )


def _count_pre_tokens(
    pre_tokenize: Split, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate pre-token counts per slice so Spark does not group one row per occurrence."""
    for batch in batches:
        for start, end in iter_slice_bounds(
            get_lengths(batch["text"]), _TEXT_BYTES_PER_SLICE
        ):
            unique_pre_tokens, counts = (
                pre_tokenize(batch["text"][start:end])
                .flatten()
                .value_counts()
                .flatten()
            )
            yield pa.record_batch(
                {
                    "pre_token": unique_pre_tokens.cast(batch["text"].type),
                    "count": counts,
                }
            )


def _count_pieces(tokenizer: Tokenizer, unique_pre_tokens: pa.Array) -> pa.Array:
    # Disable the cache: inputs are distinct, and a worker would retain one for every task it ran.
    tokenizer.model._resize_cache(0)
    encodings = tokenizer.encode_batch_fast(
        unique_pre_tokens.to_pylist(), add_special_tokens=False
    )
    return pa.array(map(len, encodings), pa.int32())


def _tally(pre_tokenize: Split, common_vocab: pa.Table, texts: pa.Array) -> pa.Array:
    """Return each text's token count from common pre-tokens and the frequencies of its rare ones."""
    pre_token_lists = pre_tokenize(texts)
    encoded = pre_token_lists.flatten().dictionary_encode()
    vocab_size = max(len(encoded.dictionary), 1)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * vocab_size, get_lengths(pre_token_lists))
        + encoded.indices.to_numpy()
    )
    flat_indices, frequencies = np.unique(flat_indices, return_counts=True)
    rows, codes = np.divmod(flat_indices, vocab_size)

    # index_in builds a hash table from its second argument, so pass the smaller slice vocabulary.
    match_indices = pc.index_in(common_vocab["pre_token"], encoded.dictionary)
    piece_counts_by_code = np.zeros(vocab_size, np.int32)
    piece_counts_by_code[match_indices.drop_null().to_numpy()] = (
        common_vocab["pieces"].filter(match_indices.is_valid()).to_numpy()
    )
    piece_counts = piece_counts_by_code[codes]
    common_tokens = np.bincount(rows, frequencies * piece_counts, len(texts)).astype(
        np.int64
    )
    rare_indices = np.flatnonzero(piece_counts == 0)
    rare_entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(codes[rare_indices]), frequencies[rare_indices]],
        ["pre_token", "frequency"],
    )
    offsets = np.searchsorted(rows[rare_indices], np.arange(len(texts) + 1))
    rare_lists = pa.ListArray.from_arrays(offsets, rare_entries)
    return pa.StructArray.from_arrays(
        [common_tokens, rare_lists], ["common_tokens", "rare"]
    )
