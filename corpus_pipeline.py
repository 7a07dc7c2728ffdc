"""Pipeline that turns raw documents into a tokenized training mix.

    spark-submit corpus_pipeline.py DATA OUTPUT

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the
shared directory, so losing an executor recomputes at most part of a single stage.

Every stage processes untruncated text, tolerates nulls in any column, and returns empty output for
empty input. Extra columns pass through unless they are named `piece_ids` or `n_pieces`. Duplicate
rows are processed identically, except that `drop_near_copies` keeps only one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import inputs
from playlake.llm.piece_sampling import sample_pieces
from playlake.llm.quality import filter_by_quality
from playlake.llm.queries import (
    NEAR_DUPLICATE_SIMHASH,
    SOURCE_MIX,
    load_piece_model,
    fit_quality_ranker,
)
from playlake.llm.secret_scan import mask_secrets
from playlake.scratch import materialize_and_release, temporary_steps
from playlake.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality ranker accepts. Null text is scored as empty text."""
    return filter_by_quality(
        docs, fit_quality_ranker(docs, inputs.labels(spark, data_dir))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Texts with no words form one cluster."""
    return NEAR_DUPLICATE_SIMHASH.deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample each row zero to three times to meet its source's target. Ids are unchanged."""
    return SOURCE_MIX.apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace `text` with sampled `piece_ids` that decode back to it, and add their count."""
    encoded = sample_pieces(docs, load_piece_model())
    return encoded.withColumn("n_pieces", F.size("piece_ids").cast("long")).drop("text")


STAGES = [
    ("quality", drop_low_quality),
    ("near_dedup", drop_near_copies),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`. Empty input returns an empty result."""
    docs = inputs.documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize_and_release(docs, stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the result."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder or URI of the tables documents and labels")
    parser.add_argument("output", help="new folder or URI for the result")
    args, spark = parser.parse_args(), build_session()
    with temporary_steps(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
