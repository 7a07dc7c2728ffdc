"""Test secret scanning against reference regexes. All credentials are fake."""

import base64
import hashlib
import random
import re
import zlib

from playlake.llm import checksums, queries
from playlake.llm.secret_scan import (
    GENERIC_RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    write_input_tables,
    make_docs,
    with_clashing_columns,
)

HEX = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP22" * 2


def generic_spans(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts, **options) -> list[list[tuple]]:
    spans_per_doc = collect_column(
        find_secrets(make_docs(spark, texts), **options), "secrets"
    )
    return [[tuple(span.values()) for span in spans] for spans in spans_per_doc]


def encode_base_n(number: int, alphabet: str, length: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(length))
    )


def tokens_with_checksums() -> dict[str, str]:
    body = "MadeUp" * 5
    crc = encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)
    key = bytes.fromhex("0488ade4") + bytes(42) + b"made up " * 4
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    return {
        "github": f"ghp_{body}{crc}",
        "npm": f"npm_{body}{crc}",
        "wallet": encode_base_n(int.from_bytes(key, "big"), checksums.BASE58, 111),
        # Example key from the age specification (32 identical bytes).
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }


def test_generic_secrets_match_reference_regexes(spark):
    fragments = [
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "secret",
        "secretoken",
        "=",
        ": ",
    ]
    fragments += [
        '"',
        "'",
        " ",
        "abc",
        "xyzxyz",
        HEX,
        HEX[:23],
        FAKE_ACCESS_KEY,
        "AKIA",
    ]
    fragments += ["İ", "😀", "\n", "to\u212aen"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdef",
        "f" * 10**6,
        f"é token={HEX} " * 50_000,
    ]
    assert detect_spans(spark, texts) == [generic_spans(text or "") for text in texts]


def test_token_detection_requires_valid_checksum(spark):
    tokens = tokens_with_checksums()
    actual = detect_spans(spark, [f"é {token}." for token in tokens.values()])
    assert actual == [[(kind, 2, 2 + len(token))] for kind, token in tokens.items()]
    corrupted_tokens = [token[:20] + "7" + token[21:] for token in tokens.values()]
    assert detect_spans(spark, corrupted_tokens) == [[]] * len(tokens)


def test_jwt_and_private_key_detection_requires_valid_structure(spark):
    def make_jwt(header: bytes) -> str:
        return (
            base64.urlsafe_b64encode(header).decode().rstrip("=")
            + ".e30."
            + "MadeUp" * 4
        )

    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{'MadeUp' * 10}\n-----END RSA PRIVATE KEY-----"
    texts = [
        make_jwt(b'{"alg":"HS256"}'),
        pem_block,
        make_jwt(b'{"name":1}'),
        pem_block[:-10],
    ]
    expected = [
        [("jwt", 0, len(texts[0]))],
        [("private_key", 0, len(pem_block))],
        [],
        [],
    ]
    assert detect_spans(spark, texts) == expected


def test_supports_custom_rules(spark):
    rules = [
        *GENERIC_RULES,
        SecretRule(
            "house", ("hk-",), r"HK-\d{4}", lambda match: match[0].endswith("0")
        ),
    ]
    assert detect_spans(spark, ["HK-1230 HK-1231"], rules=rules) == [[("house", 0, 7)]]


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f'😀 token = "{HEX}" and {FAKE_ACCESS_KEY}',
        f"{HEX} end",
        *EDGE_CASE_TEXTS,
    ]
    masked_texts = collect_column(
        mask_secrets(make_docs(spark, texts), mask="#"), "text"
    )
    assert masked_texts == ['😀 #" and #', "# end", *EDGE_CASE_TEXTS]


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs = spark.sql(
        f"SELECT 0 AS doc_id, concat(CAST(X'FF' AS string), '{HEX}') AS text"
    )
    assert collect_column(find_secrets(docs), "secrets") == [
        [{"kind": "hex", "start": 1, "end": 25}]
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = with_clashing_columns(make_docs(spark, [(None, HEX)] * 2))
    assert find_secrets(docs).columns == mask_secrets(docs).columns == docs.columns
    span = {"kind": "hex", "start": 0, "end": 24}
    assert collect_column(find_secrets(docs), "secrets") == [[span]] * 2
    assert mask_secrets(find_secrets(make_docs(spark, []))).collect() == []


def test_query_hashes_only_generic_spans(spark, tmp_path):
    docs = make_docs(spark, [f"secret={HEX} {tokens_with_checksums()['npm']}", None])
    expected_generic = "assign:0:31,hex:7:31"
    assert collect_sorted_rows(
        queries.secret_spans(spark, write_input_tables(tmp_path, documents=docs))
    ) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(expected_generic.encode()).hexdigest(),
            f"{expected_generic},npm:32:72",
        ),
        (1, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
