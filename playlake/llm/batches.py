"""Helpers for running vectorized code on size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions import ColumnOrName

SLICE_LENGTH = 1 << 21


def apply_in_slices(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: ColumnOrName,
    slice_length: int = SLICE_LENGTH,
) -> Column:
    """Compute a column by calling `func` with Arrow arrays of the given columns.

    The first column must hold strings or lists. Each call receives whole rows totalling about
    `slice_length` bytes or elements, so working memory is independent of the session's batch size.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for start, end in iter_slice_bounds(get_lengths(arrays[0]), slice_length):
                yield func(*(array[start:end] for array in arrays))

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it for each reference.
    return F.arrow_udf(apply, return_type).asNondeterministic()(*columns)


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the size of each list. Nulls have length 0."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)])


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """View lists of `width` numbers as the rows of a matrix."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), width)


def iter_slice_bounds(
    lengths: np.ndarray, slice_length: int
) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into slices of about `slice_length` and yield (start, end)."""
    slice_ids = lengths_to_offsets(lengths)[:-1] // slice_length
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return pairwise([*starts.tolist(), len(lengths)])
