"""Detect and mask credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex runs only where one of
its keywords starts, and matches must then pass the rule's check, which validates the checksum if
the format has one. Extra rules therefore cost almost nothing on clean text. No shuffle is needed.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import apply_in_slices
from playlake.llm.checksums import (
    is_jwt_header,
    passes_base58check,
    passes_bech32,
    passes_crc32,
)

# Raw hex keys have no keyword, so a run of this many hex digits counts as a keyword hit.
HEX_RUN_LENGTH = 24
HEX_RUN = "<hexadecimal run>"

_MARK_HEX_DIGITS = bytes(code in b"0123456789abcdef" for code in range(256))
_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class SecretRule(NamedTuple):
    """A detection rule. Each match of `pattern` must start with one of the lowercase `keywords`."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    check: Callable[[re.Match], bool] = bool


# Provider-agnostic secret patterns.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule(
        "access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretRule("hex", (HEX_RUN,), r"[0-9a-f]+"),
)

# Published token and key formats.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_([A-Za-z0-9]{36})\b",
        lambda match: passes_crc32(match[1]),
    ),
    SecretRule(
        "npm",
        ("npm_",),
        r"npm_([A-Za-z0-9]{36})\b",
        lambda match: passes_crc32(match[1]),
    ),
    SecretRule(
        "age",
        ("age-secret-key-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        lambda match: passes_bech32(match[0]),
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        lambda match: passes_base58check(match[0]),
    ),
    SecretRule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])(eyJ[\w-]+)\.[\w-]+\.[\w-]{16,}",
        lambda match: is_jwt_header(match[1]),
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----(?:\s[\w-]{1,20}: \S{1,80}\s?){0,2}"
        r"[A-Za-z0-9+/=\\\s]{40,}-----END \1-----",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text"
) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `end`) sorted by start, then by rule order.

    Offsets are zero-based code points, and ends are exclusive. Each rule finds its leftmost
    non-overlapping matches and drops any that fail its check. Different rules' spans may overlap.

    All rows are preserved, including duplicates, and an existing `secrets` column is replaced.
    Null or empty text has no secrets. Text is never truncated, and invalid UTF-8 is read as U+FFFD.
    Empty input returns no rows.
    """
    scanner = _SecretScanner(rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(value or "") for value in texts.to_pylist()], _SPANS
        )

    return_type = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn(
        "secrets", apply_in_slices(scan_batch, return_type, F.make_valid_utf8(text))
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans that `find_secrets` detects with `mask`, merging overlapping spans.

    All rows and other columns are preserved. Text with no secrets, including null, is unchanged.
    """
    scanner = _SecretScanner(rules)

    def mask_batch(texts: pa.Array) -> pa.Array:
        values = [
            value and mask.join(scanner.clean_parts(value))
            for value in texts.to_pylist()
        ]
        return pa.array(values, texts.type)

    return docs.withColumn(
        text, apply_in_slices(mask_batch, "string", F.make_valid_utf8(text))
    )


class _SecretScanner:
    """A regex scanner that uses one Aho-Corasick automaton as a keyword prefilter."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.keywords = ahocorasick.Automaton()
        for keyword in {HEX_RUN}.union(*(rule.keywords for rule in rules)):
            rule_ids = [
                rule_id
                for rule_id, rule in enumerate(rules)
                if keyword in rule.keywords
            ]
            self.keywords.add_word(keyword, (len(keyword), rule_ids))
        self.keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        spans, last_match_ends = [], [0] * len(self.rules)
        for start, rule_id in sorted(self._hits(text)):
            match = start >= last_match_ends[rule_id] and self.patterns[rule_id].match(
                text, start
            )
            if match:
                last_match_ends[rule_id] = match.end()
                if self.rules[rule_id].check(match):
                    spans.append((self.rules[rule_id].kind, start, match.end()))
        return spans

    def clean_parts(self, text: str) -> Iterator[str]:
        """Yield what lies before, between and after the secrets."""
        max_end = 0
        for _, start, end in self.spans(text):
            if start >= max_end:
                yield text[max_end:start]
            max_end = max(max_end, end)
        yield text[max_end:]

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each candidate match."""
        # One byte per code point preserves offsets, which Unicode lowercasing could shift.
        ascii_bytes = text.encode("ascii", "replace")
        for last_index, (length, rule_ids) in self.keywords.iter(
            ascii_bytes.lower().decode()
        ):
            yield from ((last_index + 1 - length, rule_id) for rule_id in rule_ids)

        _, rule_ids = self.keywords.get(HEX_RUN)
        hex_flags = b"\0" + ascii_bytes.translate(_MARK_HEX_DIGITS)
        run_pattern = b"\0" + b"\1" * HEX_RUN_LENGTH
        start = hex_flags.find(run_pattern)
        while start >= 0:
            yield from ((start, rule_id) for rule_id in rule_ids)
            start = hex_flags.find(run_pattern, start + len(run_pattern))
