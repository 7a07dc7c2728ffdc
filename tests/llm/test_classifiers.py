"""Tests for the quality ranker and the toxicity model on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm import inputs, queries
from playlake.llm.quality import (
    fit_to_labels,
    fit_to_preferences,
    filter_by_quality,
    score_quality,
)
from playlake.llm.toxicity import fit_toxicity, score_toxicity
from playlake.llm.training import bounded_sample, sample_labelled_texts
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    write_input_tables,
    make_docs,
    make_labels,
    generate_prose,
    with_clashing_columns,
)

EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS,
    generate_prose(0, 300_000),
    *[(None, "the same text")] * 2,
]


def generate_corrupted_prose(seed: int, fraction: float) -> str:
    """Generate deliberately corrupted test prose by replacing a fraction of words with symbols."""
    words = generate_prose(seed, 200).split()
    return " ".join(
        "#$%" if i < fraction * len(words) else word for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def graded(spark):
    """Documents whose quality decreases with ID, and a ranker trained on pairs of even IDs."""
    docs = make_docs(
        spark, [generate_corrupted_prose(doc_id, doc_id / 200) for doc_id in range(200)]
    )
    rng = random.Random(0)
    pairs = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(2000)] + [
        (None, 1),
        (1, 999),
    ]
    return docs, fit_to_preferences(
        docs, spark.createDataFrame(pairs, "winner long, loser long")
    )


def test_preference_model_ranks_unseen_documents(graded):
    docs, ranker = graded
    scores = np.array(collect_column(score_quality(docs, ranker, 0.25), "score"))[1::2]
    assert np.mean((scores[:, None] > scores)[np.triu_indices(len(scores), 1)]) > 0.95
    with pytest.raises(ValueError, match="which share"):
        score_quality(docs, ranker)


@pytest.mark.parametrize("share", [0.0, 0.25, 1.0])
def test_rejects_lowest_scoring_quantile(graded, share):
    docs, ranker = graded
    scored_df = score_quality(docs, ranker, share, pass_mark=0.3)
    rows_by_strength = collect_sorted_rows(
        scored_df.select("strength", "accepted", F.col("score") >= 0.3)
    )
    num_rejected = int(200 * share)
    expected = [(False, False)] * num_rejected + [(True, True)] * (200 - num_rejected)
    assert [row[1:] for row in rows_by_strength] == expected
    accepted_df = filter_by_quality(docs, ranker, share)
    assert collect_sorted_rows(accepted_df.select("doc_id")) == collect_sorted_rows(
        scored_df.where("accepted").select("doc_id")
    )


def test_quality_scoring_handles_edge_cases_and_treats_duplicates_equally(
    spark, graded
):
    _, ranker = graded
    docs = with_clashing_columns(make_docs(spark, EDGE_CASE_ROWS))
    scores = collect_column(score_quality(docs, ranker, 0.5), "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and scores[-1] == scores[-2]
    assert filter_by_quality(docs, ranker, 0.5).columns == docs.columns
    assert (
        filter_by_quality(make_docs(spark, ["a copy"] * 10), ranker, 0.3).count() == 10
    )
    assert score_quality(make_docs(spark, []), ranker, 0.5).collect() == []


@pytest.mark.parametrize("labels", [[], [(4, 1), (5, 1), (6, None)]])
def test_accepts_all_documents_when_trained_without_negative_examples(spark, labels):
    docs = with_clashing_columns(make_docs(spark, EDGE_CASE_TEXTS))
    ranker = fit_to_labels(docs, make_labels(spark, "quality", labels))
    assert filter_by_quality(docs, ranker).count() == len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(("rank", "least", "most"), [(8, 0.97, 1.0), (0, 0.0, 0.65)])
def test_learning_word_group_interactions_requires_latent_factors(
    spark, rank, least, most
):
    # Each synthetic word is toxic with one of two fictional groups and harmless with the other.
    words = ["grob", "snerk"]
    groups = ["blues", "reds"]
    cases = [(doc_id % 2, doc_id // 2 % 2) for doc_id in range(2400)]
    texts = [
        f"{generate_prose(n, 12)} {words[w]} {groups[g]}"
        for n, (w, g) in enumerate(cases)
    ]
    is_toxic = np.array([word == group for word, group in cases])
    docs = make_docs(spark, texts)
    labels = make_labels(spark, "toxic", enumerate(map(int, is_toxic[:2000])))
    scores = collect_column(
        score_toxicity(docs, fit_toxicity(docs, labels, rank=rank)), "toxicity"
    )
    assert least <= np.mean((np.array(scores[2000:]) > 0.5) == is_toxic[2000:]) <= most


def test_generalizes_to_unseen_insult_variants_from_few_examples(spark):
    # A synthetic insult gets new suffixes in each text. Some clean texts use its stem once.
    def make_variants(doc_id: int) -> str:
        num_variants = {0: 4, 1: 1}.get(doc_id % 20, 0)
        return " ".join(f"snerkle{doc_id}x{variant}" for variant in range(num_variants))

    docs = make_docs(
        spark,
        [f"{generate_prose(n, 40 + n % 90)} {make_variants(n)}" for n in range(1000)],
    )
    is_toxic = np.arange(1000) % 20 == 0
    model = fit_toxicity(
        docs, make_labels(spark, "toxic", enumerate(map(int, is_toxic[:200])))
    )
    is_flagged = (
        np.array(collect_column(score_toxicity(docs, model), "toxicity"))
        >= queries.QUALITY_THRESHOLD
    )
    assert (
        is_flagged[200:][is_toxic[200:]].mean() > 0.9
        and is_flagged[~is_toxic].mean() < 0.01
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 0), (4, 1), (5, 0), (6, 0), (None, 1)]]
)
def test_toxicity_scoring_handles_edge_cases(spark, labels):
    docs = with_clashing_columns(make_docs(spark, EDGE_CASE_ROWS))
    model = fit_toxicity(docs, make_labels(spark, "toxic", labels))
    scored_df = score_toxicity(docs, model)
    scores = collect_column(scored_df, "toxicity")
    assert scored_df.columns == docs.columns
    assert len(scores) == len(EDGE_CASE_ROWS) and all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] and scores[-1] == scores[-2]
    assert labels or set(scores) == {0.5}
    assert score_toxicity(make_docs(spark, []), model).collect() == []


def test_samples_one_example_per_document_with_majority_label(spark):
    docs = make_docs(spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")])
    votes = [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, None), (4, 1), (None, 1)]
    examples = sample_labelled_texts(
        docs, make_labels(spark, "good", votes), "good", 10, "doc_id", "text"
    )
    assert collect_sorted_rows(examples) == [(1, False, "a"), (2, True, "")]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5000, numPartitions=n), ["id"], 70) for n in (1, 9)
    ]
    assert (
        collect_sorted_rows(samples[0]) == collect_sorted_rows(samples[1])
        and samples[0].count() == 70
    )


@pytest.mark.parametrize(
    ("query", "label", "rare_value"),
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, large_sample_data, tmp_path, query, label, rare_value
):
    scored_df = query(spark, large_sample_data)
    labels = inputs.labels(spark, large_sample_data)
    held_out = scored_df.where("held_out").join(labels, "doc_id").toPandas()
    is_rare = held_out[label] == rare_value
    is_flagged = held_out.predicted == rare_value
    assert is_flagged[is_rare].mean() > 0.9 and is_flagged[~is_rare].mean() < 0.01

    docs = (
        inputs.documents(spark, large_sample_data)
        .select("doc_id", "text")
        .repartition(3)
    )
    train_labels = labels.join(scored_df.where("NOT held_out"), "doc_id", "semi")
    rescored_df = query(
        spark, write_input_tables(tmp_path, documents=docs, labels=train_labels)
    )
    assert collect_column(rescored_df, "score") == pytest.approx(
        collect_column(scored_df, "score"), abs=1e-9
    )
