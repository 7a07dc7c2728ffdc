"""SentencePiece encoding by lattice sampling, with lossless decoding.

A text has many possible tokenizations. Forward filtering sums the weights of all tokenizations of
each prefix, and backward sampling then draws one tokenization in proportion to its weight
(Kudo: Subword Regularization, ACL 2018). Each random number is a hash of the row key and a position
in the text, so the ids are deterministic across reruns, retries and repartitioning.

No shuffle is required. Texts are not normalised and out-of-vocabulary characters use byte fallback,
so every text round-trips exactly, even one containing SentencePiece's own whitespace marker.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playlake.llm.batches import (
    apply_in_slices,
    get_lengths,
    lengths_to_offsets,
    iter_slice_bounds,
)
from playlake.llm.expressions import empty_if_null

SPACE_MARK = "▁"
# Lattice traversal takes one step per byte, so a run with no natural split point, such as a million
# repeated letters, gets a forced piece boundary after this many bytes.
MAX_SEGMENT_BYTES = 4096

_BYTES_PER_SLICE = 1 << 20
# Larger than a slice, so only slices containing a very long text need multiple lattices.
_BYTES_PER_LATTICE = 3 << 19
_IDS_PER_SLICE = 1 << 17
_NO_PIECE = -1
# This byte never occurs in UTF-8, so no piece can span it.
_BARRIER = b"\xff"


class PieceModel:
    """A vocabulary laid out for vectorised lattice traversal.

    All pieces ending at a position are suffixes of the longest one. A lattice therefore stores only
    one piece per byte of text, and the rest are reached by following the suffix links in `shorter`.
    """

    def __init__(
        self, vocab: list[bytes], log_probs: dict[int, float], byte_ids: list[int]
    ):
        """Build from each id's bytes, regular pieces' log probabilities and the 256 byte ids."""
        self.spellings = pa.array(vocab, pa.binary())
        self.lengths = get_lengths(self.spellings)
        self.byte_ids = np.array(byte_ids)
        self.log_probs = np.array(
            [log_probs.get(piece_id, 0.0) for piece_id in range(len(vocab))]
        )

        piece_to_id = {vocab[piece_id]: piece_id for piece_id in log_probs}
        self.shorter = np.full(len(vocab), _NO_PIECE)
        self.joined_bytes = np.zeros((256, 256), bool)
        nodes = {b"": 0}
        for piece, piece_id in piece_to_id.items():
            suffixes = [piece[start:] for start in range(len(piece))]
            self.shorter[piece_id] = next(
                (piece_to_id[s] for s in suffixes[1:] if s in piece_to_id), _NO_PIECE
            )
            self.joined_bytes[list(piece[:-1]), list(piece[1:])] = True
            for suffix in suffixes:
                nodes.setdefault(suffix, len(nodes))
        # Trie of reversed pieces. Edge n encodes a parent node and a byte, and leads to node n + 1.
        self.edges = pd.Index(
            [nodes[suffix[1:]] * 256 + suffix[0] for suffix in nodes if suffix]
        )
        self.node_pieces = np.array(
            [piece_to_id.get(suffix, _NO_PIECE) for suffix in nodes]
        )

    @classmethod
    def load(cls, model_file: str | Path) -> "PieceModel":
        """Load a SentencePiece model, which must have byte fallback.

        Unigram model scores are log probabilities. BPE models only rank their pieces, so those are
        assigned probabilities from a Zipf distribution.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot spell every text"
            )
        vocab, scores = [b""] * len(model), {}
        for piece_id in range(len(model)):
            if model.is_byte(piece_id):
                vocab[piece_id] = bytes([byte_ids.index(piece_id)])
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                vocab[piece_id] = (
                    model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
                )
                scores[piece_id] = model.get_score(piece_id)
        if all(score.is_integer() for score in scores.values()):
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = dict(zip(scores, np.log(zipf / zipf.sum())))
        return cls(vocab, scores, byte_ids)


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.2,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `piece_ids`: a sampled tokenization, weighted by its probability to the power `alpha`.

    An `alpha` of 0 samples tokenizations uniformly, and a large value gives the most probable one.
    Change `seed` to resample, for example once per epoch.

    All rows are preserved, and an existing `piece_ids` column is overwritten. Null or empty texts
    produce no pieces, and texts are never truncated. Rows with the same text and key get the same
    ids; a null key is treated as a regular value. Empty input produces empty output.
    """
    row_seed = F.xxhash64(F.lit(seed), key)
    sample = partial(_sample, model, alpha)
    piece_ids = apply_in_slices(
        sample,
        "array<int>",
        empty_if_null(text),
        row_seed,
        slice_length=_BYTES_PER_SLICE,
    )
    return docs.withColumn("piece_ids", piece_ids)


def decode_pieces(
    df: DataFrame, model: PieceModel, piece_ids: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a `decoded` text column, overwriting any existing one.

    A null array decodes to an empty string. Null, control and out-of-vocabulary ids are skipped,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode = partial(_decode, model)
    decoded_bytes = apply_in_slices(
        decode, "binary", piece_ids, slice_length=_IDS_PER_SLICE
    )
    return df.withColumn("decoded", F.make_valid_utf8(decoded_bytes.cast("string")))


class _Lattice:
    """Pieces and forward log weights for distinct segments, each prefixed with a barrier byte."""

    def __init__(self, model: PieceModel, alpha: float, segments: pa.Array):
        self.model = model
        self.weights = alpha * model.log_probs
        data, self.offsets = _flatten(
            pc.binary_join_element_wise(_BARRIER, segments, b"")
        )
        self.longest = self._longest_pieces(data)
        self.forward = np.zeros(len(data))
        pos = self.offsets[:-1] + 1
        ends = self.offsets[1:]
        while len(pos):
            self.forward[pos] = self._sum_over_pieces(pos)
            is_active = pos + 1 < ends
            pos, ends = pos[is_active] + 1, ends[is_active]

    def draw(self, pos: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample a piece ending at each position, given one uniform random number per position."""
        sampled = self.longest[pos]
        rows, pieces = np.arange(len(pos)), sampled
        while len(rows):
            uniforms = uniforms - np.exp(
                self._weight_through(pos, pieces) - self.forward[pos]
            )
            pieces = self.model.shorter[pieces]
            active = np.flatnonzero((uniforms >= 0) & (pieces != _NO_PIECE))
            rows = rows[active]
            pos = pos[active]
            pieces = pieces[active]
            uniforms = uniforms[active]
            sampled[rows] = pieces
        return sampled

    def _longest_pieces(self, data: np.ndarray) -> np.ndarray:
        """Find the longest piece ending at each byte, falling back to the single-byte piece."""
        longest = self.model.byte_ids[data]
        pos = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(pos):
            nodes = self.model.edges.get_indexer(nodes * 256 + data[pos - depth]) + 1
            in_trie = np.flatnonzero(nodes)
            pos = pos[in_trie]
            nodes = nodes[in_trie]
            depth = depth + 1
            pieces = self.model.node_pieces[nodes]
            longest[pos] = np.where(pieces == _NO_PIECE, longest[pos], pieces)
        return longest

    def _sum_over_pieces(self, pos: np.ndarray) -> np.ndarray:
        rows = np.arange(len(pos))
        pieces = self.longest[pos]
        log_sum = self._weight_through(pos, pieces)
        while len(active := np.flatnonzero(self.model.shorter[pieces] != _NO_PIECE)):
            rows = rows[active]
            pieces = self.model.shorter[pieces[active]]
            log_sum[rows] = np.logaddexp(
                log_sum[rows], self._weight_through(pos[rows], pieces)
            )
        return log_sum

    def _weight_through(self, pos: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the log weight of all paths that end at each position with the given piece."""
        return self.forward[pos - self.model.lengths[pieces]] + self.weights[pieces]


def _sample(
    model: PieceModel, alpha: float, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    texts = texts.cast(pa.binary())
    # SentencePiece prepends a space so that the first word is tokenized like any other.
    prefixes = pc.if_else(pa.array(get_lengths(texts) > 0), b" ", b"")
    data, text_offsets = _flatten(pc.binary_join_element_wise(prefixes, texts, b""))
    segment_offsets = _segment_offsets(model, data, text_offsets)
    text_rng_offsets = seeds.to_numpy() - text_offsets[:-1]
    piece_by_end_pos = np.full(len(data), _NO_PIECE, np.int32)
    for start, end in iter_slice_bounds(np.diff(segment_offsets), _BYTES_PER_LATTICE):
        boundaries = segment_offsets[start : end + 1]
        rng_offsets = text_rng_offsets[
            np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
        ]
        for pos, pieces in _sample_backward(
            model, alpha, data, boundaries, rng_offsets
        ):
            piece_by_end_pos[pos] = pieces
    ends = np.flatnonzero(piece_by_end_pos != _NO_PIECE)
    return pa.ListArray.from_arrays(
        np.searchsorted(ends, text_offsets), piece_by_end_pos[ends]
    )


def _segment_offsets(
    model: PieceModel, data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return offsets that no piece can span, splitting the texts into independent segments."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joined_bytes[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    for segment_idx in np.flatnonzero(np.diff(boundaries) > MAX_SEGMENT_BYTES):
        is_boundary[
            boundaries[segment_idx] : boundaries[segment_idx + 1] : MAX_SEGMENT_BYTES
        ] = True
    return np.flatnonzero(is_boundary)


def _sample_backward(
    model: PieceModel,
    alpha: float,
    data: np.ndarray,
    boundaries: np.ndarray,
    rng_offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and ids of sampled pieces. Duplicate segments share one lattice."""
    segments = _to_binary_array(data, boundaries).dictionary_encode()
    lattice = _Lattice(model, alpha, segments.dictionary)
    starts, pos = boundaries[:-1], boundaries[1:] - 1
    lattice_shifts = lattice.offsets[1:][segments.indices.to_numpy()] - boundaries[1:]
    while len(pos):
        pieces = lattice.draw(pos + lattice_shifts, _uniform(rng_offsets + pos))
        yield pos, pieces
        pos = pos - model.lengths[pieces]
        active = np.flatnonzero(pos >= starts)
        starts, pos = starts[active], pos[active]
        rng_offsets = rng_offsets[active]
        lattice_shifts = lattice_shifts[active]


def _decode(model: PieceModel, piece_ids: pa.Array) -> pa.Array:
    ids = piece_ids.flatten().fill_null(_NO_PIECE).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(model.spellings)))
    data, offsets = _flatten(model.spellings.take(valid_ids))
    decoded_bytes = _to_binary_array(
        data, offsets[lengths_to_offsets(get_lengths(piece_ids))]
    )
    without_prefix = pc.binary_replace_slice(decoded_bytes, 0, 1, b"")
    return pc.if_else(pc.starts_with(decoded_bytes, " "), without_prefix, decoded_bytes)


def _uniform(counters: np.ndarray) -> np.ndarray:
    """Hash counters to uniform values in [0, 1) using the SplitMix64 constants."""
    bits = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ (bits >> 31)) >> 11) * 2.0**-53


def _flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a newly computed (unsliced) binary array."""
    offsets = lengths_to_offsets(get_lengths(values))
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
