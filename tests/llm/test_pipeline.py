"""Tests for each stage of the corpus pipeline. The spam and the credential are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from playlake.llm import inputs, queries
from playlake.llm.piece_sampling import decode_pieces
from playlake.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    write_input_tables,
    make_docs,
    make_labels,
    generate_prose,
    with_clashing_columns,
)

CLEAN_DOCS = [
    (doc_id, generate_prose(doc_id, 20 + doc_id), "ab"[doc_id % 2])
    for doc_id in range(100)
]
SPAM_DOCS = [
    (doc_id, "BUY!! NOW!! " * (doc_id - 90), "a") for doc_id in range(100, 120)
]
LONG_DOC = (120, generate_prose(120, 100_000), "c")
DOC_WITH_SECRET = (121, f"{generate_prose(121, 80)} password=made-up-value", None)
EMPTY_DOCS = [(122, None, "a"), (123, "", "a")]
DOC_WITHOUT_ID = (None, generate_prose(124, 60), "b")
DUPLICATE_DOCS = [
    CLEAN_DOCS[5],
    (125, CLEAN_DOCS[6][1], "b"),
    (126, f"{LONG_DOC[1]} more", "a"),
]
ROWS = [
    *CLEAN_DOCS,
    *SPAM_DOCS,
    LONG_DOC,
    DOC_WITH_SECRET,
    *EMPTY_DOCS,
    DOC_WITHOUT_ID,
    *DUPLICATE_DOCS,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    labels = make_labels(
        spark, "quality", [(row[0], int(row not in SPAM_DOCS)) for row in ROWS]
    )
    tables = {"documents": make_docs(spark, ROWS), "labels": labels}
    return write_input_tables(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="module")
def after(cluster_like, folder) -> dict:
    """Run the pipeline on documents with extra columns and return each stage's output by name."""
    docs = with_clashing_columns(inputs.documents(cluster_like, folder))
    stage_outputs = {"start": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(cluster_like, docs, folder))
    return stage_outputs


def count_doc_rows(docs, text_col: str = "text") -> Counter:
    return Counter(collect_sorted_rows(docs.select("doc_id", text_col, "source")))


def test_all_stages_except_last_preserve_schema(after):
    assert all(
        docs.dtypes == after["start"].dtypes for docs in list(after.values())[:-1]
    )


def test_removes_only_spam_and_duplicates(after):
    assert count_doc_rows(after["quality"]) == Counter(ROWS) - Counter(SPAM_DOCS)
    expected = Counter(
        [*CLEAN_DOCS, LONG_DOC, DOC_WITH_SECRET, EMPTY_DOCS[0], DOC_WITHOUT_ID]
    )
    assert count_doc_rows(after["near_dedup"]) == expected


def test_only_the_secret_is_masked(after):
    changed_rows = count_doc_rows(after["secrets"]) - count_doc_rows(
        after["near_dedup"]
    )
    assert changed_rows == {(121, f"{generate_prose(121, 80)} [REDACTED]", None): 1}
    assert after["secrets"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_small_sources_are_upsampled_and_token_ids_round_trip(after):
    mix_counts = count_doc_rows(after["mix"])
    assert mix_counts.keys() <= count_doc_rows(after["secrets"]).keys()
    assert {mix_counts[row] for row in CLEAN_DOCS} == {3} and mix_counts[LONG_DOC] == 1
    decoded_df = decode_pieces(after["sentencepiece"], queries.load_piece_model())
    assert count_doc_rows(decoded_df, "decoded") == mix_counts


def test_full_run_matches_stage_by_stage_output(spark, folder, after):
    result_df = corpus_pipeline.run(spark, folder)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        after["sentencepiece"].select(*result_df.columns)
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    tables = {
        "documents": make_docs(spark, []),
        "labels": make_labels(spark, "quality", []),
    }
    assert (
        corpus_pipeline.run(spark, write_input_tables(tmp_path, **tables)).collect()
        == []
    )
