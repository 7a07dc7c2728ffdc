"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from playlake.llm import inputs, queries
from playlake.llm.pii.detector import (
    KINDS,
    STRICT_KINDS,
    find_personal_data,
    fit_detector,
    mask_personal_data,
)
from playlake.llm.pii.examples import generate_synthetic_examples
from tests.compare import explain_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    write_input_tables,
    make_docs,
    with_clashing_columns,
)

# None of these sentences is among the training examples.
HELD_OUT_EXAMPLES = {
    "you can phone her at 415-555-0132 after six": "you can phone her at [LOCAL_PHONE] after six",
    "Our desk (212) 555-0188 is open": "Our desk [LOCAL_PHONE] is open",
    "his amex 3782 822463 10005 expired": "his amex [OTHER_CARD] expired",
    "with ssn 219-09-9999, born in May": "with ssn [SSN], born in May",
    "rent goes to DE89 3704 0044 0532 0130 00 monthly": "rent goes to [IBAN] monthly",
    "seen at 2001:db8::8a2e:370:7334 twice": "seen at [LONG_IP] twice",
    "ask kim [at] example [dot] com please": "ask [SPELLED_EMAIL] please",
}
HARD_NEGATIVES = [
    "released on 2021-03-14 at 12:30:45",
    "your order 415-555-0132 has shipped",
    "the war of 1914-1918",
    "pi is 3.14159265 and e is 2.71828",
    "ISBN 978-3-161-48410-0",
    "3782 822463 10006 fails its check, like 4111 1111 1111 1112",
    "DE88 3704 0044 0532 0130 00",
    "Version 2.0. and 999.300.1.1",
    "the adapter 00:1a:2b:3c:4d:5e",
    "4155550132 grains of sand",
]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def strict_spans(text: str) -> set[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda card: 16 <= len(extract_digits(card)) <= 19
            and passes_luhn(extract_digits(card)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda phone: 8 <= len(extract_digits(phone)) <= 15,
        ),
    }
    return {
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }


def detect_spans(spark, detector, texts, kinds=KINDS) -> list[set[tuple]]:
    spans_per_doc = collect_column(
        find_personal_data(make_docs(spark, texts), detector), "personal_data"
    )
    return [
        {tuple(span.values()) for span in spans if span["kind"] in kinds}
        for spans in spans_per_doc
    ]


def test_strict_spans_match_reference_regexes(spark, detector):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+1 (555) ",
        "4111111111111111",
        "x",
    ]
    fragments += ["10.0.", "255", "256", "0007", "1.2.3.4", "4111 1111 ", "1111-1111"]
    fragments += ["😀", "é", "\n", "٣"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 16))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    expected = [strict_spans(text or "") for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == set(STRICT_KINDS)
    assert detect_spans(spark, detector, texts, STRICT_KINDS) == expected


def test_handles_very_long_matches_and_many_spans(spark, detector):
    long_email = "a@b" + ".c" * 100_000
    texts = [
        "a" * 500_000 + "@",
        "1 " * 100_000,
        "7" * 200_000,
        long_email,
        "é a@b.c " * 20_000,
    ]
    actual = detect_spans(spark, detector, texts)
    assert actual[:4] == [set(), set(), set(), {("email", 0, len(long_email))}]
    assert actual[4] == strict_spans(texts[4])


def test_classifier_distinguishes_pii_from_hard_negatives(spark, detector):
    masked_df = mask_personal_data(
        make_docs(spark, [*HELD_OUT_EXAMPLES, *HARD_NEGATIVES]), detector
    )
    assert collect_column(masked_df, "text") == [
        *HELD_OUT_EXAMPLES.values(),
        *HARD_NEGATIVES,
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark, detector):
    texts = ["😀 a@b.c\ufeff and 1.2.3.4@e.f, +1 (229) 555-4838", *EDGE_CASE_TEXTS]
    masked_texts = collect_column(
        mask_personal_data(make_docs(spark, texts), detector), "text"
    )
    assert masked_texts == ["😀 [EMAIL]\ufeff and [EMAIL], [PHONE]", *EDGE_CASE_TEXTS]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, detector):
    docs = with_clashing_columns(make_docs(spark, [(None, "a@b.c")] * 2))
    masked_df = mask_personal_data(docs, detector)
    assert masked_df.columns == docs.columns
    assert (
        collect_sorted_rows(masked_df.select("text", "row", "loose"))
        == [("[EMAIL]", "extra", "extra")] * 2
    )
    assert find_personal_data(make_docs(spark, []), detector).collect() == []


def test_untrained_detector_finds_only_strict_formats(spark):
    untrained = fit_detector(generate_synthetic_examples(spark, per_sentence=0))
    assert detect_spans(spark, untrained, ["call 415-555-0132 or a@b.c"]) == [
        {("email", 21, 26)}
    ]


def test_detection_has_no_false_positives_python_udfs_or_shuffles(
    spark, detector, sample_data
):
    detected_df = find_personal_data(inputs.documents(spark, sample_data), detector)
    assert not re.search("Python|Arrow|Exchange", explain_plan(detected_df))
    classifier_matches = {
        text[start:end]
        for text, spans in detected_df.select("text", "personal_data").collect()
        for kind, start, end in spans
        if kind not in STRICT_KINDS
    }
    # Two adjacent card numbers exceed the strict length limit, so only the classifier detects them.
    assert all(len(value) == 16 and passes_luhn(value) for value in classifier_matches)


def test_query_lists_spans_by_kind(spark, tmp_path):
    docs = make_docs(spark, ["1.2.3.4 a@b.c SSN 219-09-9999", None])
    expected_strict = "email:8:13,ip:0:7"
    assert collect_sorted_rows(
        queries.personal_data_spans(spark, write_input_tables(tmp_path, documents=docs))
    ) == [
        (
            0,
            1,
            1,
            0,
            0,
            hashlib.sha256(expected_strict.encode()).hexdigest(),
            f"{expected_strict},ssn:18:29",
        ),
        (1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
