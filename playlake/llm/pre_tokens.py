r"""Split a batch of texts into pre-tokens, which a byte-level tokenizer encodes independently.

Pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Boundaries come from a vectorized comparison of adjacent bytes across the batch, which is several
times faster than running the regex. Pre-tokens are zero-copy views of the concatenated texts.
"""

import re
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from playlake.llm.batches import get_lengths, lengths_to_offsets

# One example per class: letter, number, symbol. A character that groups with none is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def pre_tokens(texts: pa.Array, added_tokens: Sequence[str] = ()) -> pa.Array:
    """Return each text's list of pre-tokens, keeping added tokens whole. Texts must be non-null."""
    text_bytes = b"".join(texts.cast(pa.large_binary()).to_pylist())
    data = np.frombuffer(text_bytes, np.uint8)
    offsets = lengths_to_offsets(get_lengths(texts))
    added_spans = _find_added_token_spans(text_bytes, offsets, added_tokens)
    # Splitting rules never cross the boundary of a text or an added token.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[added_spans] = True

    char_classes = _classify_bytes(text_bytes)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. Only a space joins the next pre-token.
    last_whitespace = np.flatnonzero(
        (char_classes == _WHITESPACE_CLASS) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := data[last_whitespace] >> 6 == 2).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True

    start, end = _matches_to_spans(_CONTRACTION.finditer(text_bytes)).T
    is_contraction = is_start[start] & ~is_boundary[start + 1] & ~is_boundary[end - 1]
    is_start[start[is_contraction] + 1] = False
    is_start[end[is_contraction]] = True

    for start, end in added_spans:
        is_start[start + 1 : end] = False
    starts = np.flatnonzero(is_start)
    buffers = pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(text_bytes)
    tokens = pa.StringArray.from_buffers(len(starts) - 1, *buffers)
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), tokens)


def _find_added_token_spans(
    text_bytes: bytes, offsets: np.ndarray, added_tokens: Sequence[str]
) -> np.ndarray:
    present_tokens = [
        token for token in map(str.encode, added_tokens) if token in text_bytes
    ]
    if not present_tokens:
        return _matches_to_spans([])
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(present_tokens, key=len, reverse=True)))
    )
    text_spans = pairwise(offsets.tolist())
    return _matches_to_spans(
        match for span in text_spans for match in pattern.finditer(text_bytes, *span)
    )


def _matches_to_spans(matches: Iterable[re.Match]) -> np.ndarray:
    return np.array([match.span() for match in matches], np.int64).reshape(-1, 2)


def _classify_bytes(text_bytes: bytes) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    ascii_table = bytes(_classify_code_points(range(0x80))).ljust(0x100)
    char_classes = np.frombuffer(bytearray(text_bytes).translate(ascii_table), np.uint8)
    data = np.frombuffer(text_bytes, np.uint8)
    is_multibyte = data >= 0x80
    code_points = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    encoded = pa.array(code_points).dictionary_encode()
    multibyte_classes = np.array(
        _classify_code_points(encoded.dictionary.to_pylist()), np.uint8
    )[encoded.indices.to_numpy()]
    char_classes[is_multibyte] = np.repeat(
        multibyte_classes, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return char_classes


def _classify_code_points(code_points: Iterable[int]) -> list[int]:
    """Classify code points using `tokenizers`, as its Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify_char(char: str) -> int:
        matching_classes = (
            i
            for i, example in enumerate(_CHAR_CLASS_EXAMPLES)
            if len(split(example + char)) == 1
        )
        return next(matching_classes, _WHITESPACE_CLASS)

    return [classify_char(chr(code_point)) for code_point in code_points]
